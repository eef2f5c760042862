"""DuckDB SQL equivalents of the queries in ``queries.profiling``."""

from climasift.presets import MEASURES, NUMERIC_COLUMNS
from climasift.queries.common_sql import (
    ALL_CODES,
    IS_COMPLETE,
    NULLIFIED,
    expand_per_column,
    marked,
    feature_stats_sql,
    union_per_column,
    trimmed,
)

TABLE_SHAPE = "SELECT count(*) AS total_rows, 11 AS total_columns FROM observations"

NULL_PROFILE = f"WITH {NULLIFIED} " + union_per_column(
    """SELECT '@' AS column_name, count(*) - count(@) AS missing_count, count(*) AS total_rows, 11 AS total_columns
    FROM marked""",
    ("obs_date", *NUMERIC_COLUMNS, "remark"),
)

_VALUE_CATEGORIES = (
    "not_finite",
    "code_9999",
    "code_999",
    "code_99",
    "below_range",
    "above_range",
    "in_range",
)

CODE_AND_RANGE_CENSUS = f"""
    WITH ranges(feature, low, high) AS (
        VALUES ('longitude', -180, 180), ('latitude', -90, 90), ('elevation', NULL, NULL),
               ('max_temperature', -50, 60), ('min_temperature', -50, 60),
               ('precipitation', 0, NULL), ('wind', 0, NULL), ('relative_humidity', 0, 100)),
    classed AS (
        SELECT feature,
               CASE WHEN x IS NULL OR NOT isfinite(x) THEN 'not_finite' WHEN x = -9999 THEN 'code_9999'
                    WHEN x = -999 THEN 'code_999' WHEN x = -99 THEN 'code_99' WHEN x < low THEN 'below_range'
                    WHEN x > high THEN 'above_range' ELSE 'in_range' END AS kind
        FROM ({union_per_column("SELECT '@' AS feature, @ AS x FROM observations")}) JOIN ranges USING (feature))
    SELECT feature, {expand_per_column("count(*) FILTER (kind = '@') AS @", _VALUE_CATEGORIES)}
    FROM ranges LEFT JOIN classed USING (feature) GROUP BY feature"""

RAW_FEATURE_STATS = f"WITH {NULLIFIED} {feature_stats_sql('marked')}"

HUMIDITY_UNITS_BY_FILE = f"""
    SELECT source_file, count(relative_humidity) AS humidity_values, quantile_cont(relative_humidity, 0.99) AS p99,
           coalesce(p99 > 1.5, false) AS is_percent, count(*) FILTER (relative_humidity > 1.5) AS values_above
    FROM ({marked("observations", codes=ALL_CODES)}) GROUP BY source_file"""


def _quantile_bounds_sql(low_percentile: int, high_percentile: int) -> str:
    return f"""
    SELECT '@' AS feature, len(sorted) AS value_count,
           sorted[({low_percentile} * len(sorted) + 99) // 100] AS q_low,
           sorted[({high_percentile} * len(sorted) + 99) // 100] AS q_high,
           len([x FOR x IN sorted IF x < q_low]) AS below, len([x FOR x IN sorted IF x > q_high]) AS above
    FROM (SELECT coalesce(list(@ ORDER BY @), []) AS sorted FROM marked WHERE @ IS NOT NULL)"""


QUANTILE_BOUNDS_EXACT = (
    f"WITH {NULLIFIED} {union_per_column(_quantile_bounds_sql(1, 99))}"
)

MEASURE_QUARTILES = (
    f"WITH {NULLIFIED} {union_per_column(_quantile_bounds_sql(25, 75), MEASURES)}"
)

TRIM_QUANTILES = f"""
    WITH {NULLIFIED}, complete AS (SELECT * FROM marked WHERE {expand_per_column("@ IS NOT NULL", MEASURES, " AND ")}),
    {trimmed("complete")}
    SELECT row_id,
           CASE {expand_per_column("WHEN row_id NOT IN (SELECT row_id FROM after_@) THEN '@'", MEASURES, " ")} END AS removed_by
    FROM complete"""

CLEANER_AGREEMENT = f"""
    WITH {NULLIFIED},
    classified AS (
        SELECT coalesce(max_temperature >= min_temperature, false) AS is_ordered, {IS_COMPLETE} AS is_complete,
               row_id = min(row_id) OVER (PARTITION BY obs_date, remark, {expand_per_column("@", NUMERIC_COLUMNS)}) AS is_first,
               {expand_per_column("@ NOT IN (-999, -99)", separator=" AND ")} AS has_no_code
        FROM marked)
    SELECT is_ordered AND is_first AS impute_keeps, is_complete AND has_no_code AS clip_keeps,
           is_complete AND is_ordered AS zfilter_keeps, count(*) AS row_count
    FROM classified GROUP BY ALL"""
