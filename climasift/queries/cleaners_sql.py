"""DuckDB reference queries for ``queries.cleaners``."""

from climasift.presets import MEASURES, NUMERIC_COLUMNS
from climasift.queries.common_sql import (
    COLUMNS,
    FLOORED_STD,
    IMPUTED,
    UNIT_STD,
    clipped,
    expand_per_column,
    feature_stats_sql,
    union_per_column,
    zfiltered,
)

_CLIPPED = clipped("observations", "source_file")
_ZFILTERED = zfiltered("observations")
_IMPUTATION_STATS = union_per_column(
    """SELECT '@' AS column_name, count(*) - count(@) AS affected_values, avg(@) AS fill_mean
    FROM ordered HAVING count(@) BETWEEN 1 AND count(*) - 1""",
    NUMERIC_COLUMNS,
)
_TRIM_STATS = union_per_column(
    f"""SELECT '@' AS feature, list_position({list(MEASURES)}, '@') AS step_no, rows_before, q_low, q_high,
    rows_before - (SELECT count(*) FROM after_@) AS rows_removed FROM bounds_@""",
    MEASURES,
)
_REJECTION_COUNTS = """
    count(*) AS raw_rows, count(*) FILTER (screened.status = 'inverted') AS inverted_rows,
    count(*) FILTER (screened.status = 'incomplete') AS incomplete_rows,
    count(*) FILTER (screened.status = 'sound') - count(kept.row_id) AS outlier_rows, count(kept.row_id) AS kept_rows
    FROM screened LEFT JOIN kept ON kept.row_id = screened.row_id"""

IMPUTED_ROWS = f"""
    WITH {IMPUTED}
    SELECT *, (max_temperature + min_temperature) / 2 AS avg_temp,
           {expand_per_column("(@ - avg(@) OVER ()) / coalesce(nullif(stddev_samp(@) OVER (), 0), 1) AS @_scaled", MEASURES)}
    FROM trimmed"""

IMPUTATION_REPORT = f"WITH {IMPUTED} {_IMPUTATION_STATS}"

OUTLIER_REPORT = f"WITH {IMPUTED} {_TRIM_STATS}"

IMPUTE_AUDIT = f"""
    WITH {IMPUTED}
    SELECT 'fill_missing' AS step, * FROM ({_IMPUTATION_STATS})
    UNION ALL BY NAME
    SELECT 'outlier_filter' AS step, feature AS column_name, q_low, q_high, rows_removed FROM ({_TRIM_STATS})"""

IMPUTE_CLEANING_SUMMARY = f"""
    WITH {IMPUTED},
    sizes AS (SELECT {expand_per_column("(SELECT count(*) FROM @) AS n_@", ("marked", "distinct_rows", "ordered", "trimmed"))})
    SELECT n_marked AS raw_rows, n_marked - n_distinct_rows AS duplicate_rows,
           n_distinct_rows - n_ordered AS temperature_rows, n_ordered - n_trimmed AS trimmed_rows,
           n_trimmed AS final_rows,
           n_marked - n_trimmed AS removed_rows, 100 * removed_rows / nullif(n_marked, 0) AS percent_removed
    FROM sizes"""

CLIPPED_ROWS = f"WITH {_CLIPPED} SELECT row_id, {COLUMNS} FROM clipped"

CLIP_FEATURE_STATS = f"WITH {_CLIPPED} {feature_stats_sql('clipped', UNIT_STD)}"

ZFILTERED_ROWS = f"WITH {_ZFILTERED} SELECT row_id, {COLUMNS} FROM kept"

ZFILTER_REJECTION_TOTALS = f"WITH {_ZFILTERED} SELECT {_REJECTION_COUNTS}"

ZFILTER_REJECTION_COUNTS = f"WITH {_ZFILTERED} SELECT screened.source_file, {_REJECTION_COUNTS} GROUP BY screened.source_file"

ZSCORE_OUTLIER_VALUES = f"WITH {_ZFILTERED} " + union_per_column(
    """SELECT row_id, '@' AS feature, o.source_file, o.@ AS raw_value, z.@ AS z
    FROM z JOIN observations o USING (row_id) WHERE abs(z.@) > 5"""
)

ZFILTER_FEATURE_STATS = f"""
    WITH {_ZFILTERED}, survivors AS (SELECT * FROM sound SEMI JOIN kept USING (row_id))
    SELECT feature, used.count, used.mean, used.std,
           coalesce(rest.count, 0) AS kept_count, rest.mean AS kept_mean, rest.std AS kept_std
    FROM ({feature_stats_sql("sound", FLOORED_STD)}) used LEFT JOIN ({feature_stats_sql("survivors")}) rest USING (feature)"""
