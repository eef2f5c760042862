"""DuckDB SQL equivalents of the queries in ``queries.steps``."""

from climasift.presets import MEASURES, NUMERIC_COLUMNS
from climasift.queries.common_sql import (
    ALL_CODES,
    COLUMNS,
    IS_COMPLETE,
    NULLIFIED,
    expand_per_column,
    marked,
)

_CODES_NULLIFIED = marked("observations", NUMERIC_COLUMNS, ALL_CODES)
_FEATURES = f"(SELECT row_id, {COLUMNS} FROM ({marked('observations')}))"
_HAS_MEASURES = expand_per_column("@ IS NOT NULL", MEASURES, " AND ")


def _clamp_sql(column: str, low: float, high: float | None = None) -> str:
    upper_clause = "" if high is None else f"WHEN {column} > {high} THEN {high}"
    return f"CASE WHEN {column} < {low} THEN {low} {upper_clause} ELSE {column} END"


SELECT_FEED_NUMERIC_COLUMNS = f"SELECT message_id, {COLUMNS} FROM observation_feed"

REQUIRED_FEATURES = f"SELECT row_id, {COLUMNS} FROM observations"

UNION_ARCHIVE_AND_FEED = (
    "SELECT * FROM observations UNION ALL BY NAME SELECT * FROM observation_feed"
)

NULLIFY_MISSING_CODES = f"SELECT row_id, {COLUMNS}, solar FROM ({_CODES_NULLIFIED})"

COMPLETE_READINGS = f"SELECT * FROM {_FEATURES} WHERE {IS_COMPLETE}"

DROP_INVERTED_TEMPERATURES = f"SELECT * FROM {_FEATURES} WHERE coalesce(min_temperature <= max_temperature, true)"

CLAMPED_READINGS = f"""
    SELECT row_id, {_clamp_sql("longitude", -180, 180)} AS longitude, {_clamp_sql("latitude", -90, 90)} AS latitude,
           elevation,
           {_clamp_sql("max_temperature", -50, 60)} AS max_temperature,
           {_clamp_sql("min_temperature", -50, 60)} AS min_temperature,
           {_clamp_sql("precipitation", 0)} AS precipitation, {_clamp_sql("wind", 0)} AS wind,
           {_clamp_sql("relative_humidity", 0, 100)} AS relative_humidity
    FROM {_FEATURES}"""

LOG_TRANSFORMED_READINGS = f"""
    SELECT * REPLACE (ln(1 + {_clamp_sql("precipitation", 0)}) AS precipitation, ln(1 + {_clamp_sql("wind", 0)}) AS wind)
    FROM {_FEATURES}"""

HUMIDITY_AS_FRACTION = f"""
    SELECT row_id, source_file,
           if(quantile_cont(relative_humidity, 0.99) OVER (PARTITION BY source_file) > 1.5,
              {_clamp_sql("relative_humidity", 0, 100)} / 100, relative_humidity) AS relative_humidity
    FROM ({_CODES_NULLIFIED})"""

MIDPOINT_TEMPERATURES = f"""
    SELECT row_id, min_temperature, max_temperature, (min_temperature + max_temperature) / 2 AS avg_temp
    FROM {_FEATURES}"""

FLOAT32_READINGS = (
    f"SELECT row_id, {expand_per_column('@::FLOAT AS @')} FROM {_FEATURES}"
)

DISTINCT_OBSERVATIONS = f"""
    WITH {NULLIFIED}
    SELECT min(row_id) AS row_id, arg_min(source_file, row_id) AS source_file, obs_date, {COLUMNS}, solar, remark,
           count(*) AS copies
    FROM marked GROUP BY ALL"""

DISTINCT_MESSAGES = "SELECT *, count(*) AS copies FROM observation_feed GROUP BY ALL"

IMPUTE_MEANS = f"""
    WITH {NULLIFIED}
    SELECT row_id, {expand_per_column("coalesce(@, avg(@) OVER ()) AS @", NUMERIC_COLUMNS)},
           {expand_per_column("(marked.@ IS NULL AND count(marked.@) OVER () > 0)::INT", NUMERIC_COLUMNS, " + ")} AS filled_values
    FROM marked"""

MEAN_IMPUTED_MEASURES = f"SELECT row_id, {expand_per_column('coalesce(@, avg(@) OVER ()) AS @', MEASURES)} FROM ({_CODES_NULLIFIED})"

RAW_ZSCORES = f"""
    SELECT row_id, {expand_per_column("(@ - avg(@) OVER ()) / coalesce(nullif(stddev_pop(@) OVER (), 0), 1) AS @")}
    FROM {_FEATURES}"""

FILTER_ZSCORE_OUTLIERS = f"SELECT * FROM feature_points WHERE {expand_per_column('isfinite(@) AND abs(@) <= 5', separator=' AND ')}"

MEASURE_VECTORS = f"""
    SELECT row_id, unnest([0, 1, 2, 3, 4]) AS dimension, unnest([{expand_per_column("@", MEASURES)}]) AS value
    FROM {_FEATURES} WHERE {_HAS_MEASURES}"""

STANDARD_SCALE = f"""
    SELECT row_id, (max_temperature + min_temperature) / 2 AS avg_temp, {expand_per_column("@", MEASURES)},
           {expand_per_column("coalesce((@ - avg(@) OVER ()) / nullif(stddev_samp(@) OVER (), 0), 0) AS @_scaled", MEASURES)}
    FROM {_FEATURES} WHERE {_HAS_MEASURES}"""
