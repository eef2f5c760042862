"""DuckDB reference queries for ``queries.exports``."""

from climasift.presets import FEATURES
from climasift.queries.common_sql import (
    COLUMNS,
    MESSAGES,
    POINTS,
    clipped,
    expand_per_column,
    marked,
    feature_stats_sql,
    nearest,
    sound,
    union_per_column,
    zfiltered,
)

_AS_FLOATS = expand_per_column("@::FLOAT AS @")
_MEANS = f"""
    {POINTS}, {nearest("points", "point_id")},
    means AS (SELECT cluster, {expand_per_column("avg(@) AS @")}, count(*) AS count FROM labeled GROUP BY cluster)"""

CLIP_PARQUET_EXPORT = f"WITH {clipped('observations', 'source_file')} SELECT row_id, {_AS_FLOATS} FROM clipped"

ZFILTER_EXPORT_BY_SOURCE = f"WITH {zfiltered('observations')} SELECT row_id, source_file, {_AS_FLOATS} FROM kept"

ARCHIVE_AS_CSV = "SELECT * FROM observations"

POINTS_AS_PARQUET = f"WITH {POINTS} SELECT point_id, {_AS_FLOATS} FROM points"

FEED_AS_CSV_BY_SENDER = f"""
    WITH {MESSAGES} SELECT message_id, obs_date, {COLUMNS}, sender FROM messages"""

POINT_STATS_AS_JSON = f"WITH {POINTS} {feature_stats_sql('points')}"

POINT_STATS_AS_CSV = (
    f"WITH {POINTS} SELECT feature, mean, std FROM ({feature_stats_sql('points')})"
)

CENTERS_AS_JSON_ARRAY = CENTERS_AS_TAB_TEXT = (
    f"WITH {_MEANS} SELECT cluster, {COLUMNS} FROM means"
)

CENTERS_AS_JSON_LINES = f"WITH {_MEANS} SELECT * FROM means"

CENTERS_PUBLISH_AND_RELOAD = f"""
    WITH {_MEANS}
    SELECT file_format, cluster, {COLUMNS}, if(file_format = 'json_lines', count, NULL) AS count
    FROM means, (VALUES ('json_array'), ('json_lines'), ('tab_text')) formats(file_format)"""

OBSERVATION_UPSERT = f"""
    WITH readings AS (
        SELECT 'archive' AS origin, row_id AS origin_id, obs_date, {COLUMNS} FROM observations
        UNION ALL BY NAME
        SELECT 'feed' AS origin, message_id AS origin_id, sent_at, obs_date, {COLUMNS} FROM observation_feed)
    SELECT longitude, latitude, obs_date, origin, origin_id, {expand_per_column("@", FEATURES[2:])} FROM ({marked("readings")})
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY longitude, latitude, obs_date ORDER BY origin = 'feed' DESC, sent_at DESC, origin_id DESC) = 1"""

RUNNING_STATS_BY_DAY = f"""
    WITH {MESSAGES}, {sound("messages")},
    so_far AS MATERIALIZED (
        SELECT * FROM (SELECT DISTINCT sent_at::DATE AS sent_date FROM sound) JOIN sound ON sent_at::DATE <= sent_date)
""" + union_per_column(
    """SELECT sent_date, '@' AS feature, count(*) AS count, avg(@) AS mean, greatest(stddev_pop(@), 1e-8) AS std,
    min(@) AS min, max(@) AS max FROM so_far GROUP BY sent_date"""
)
