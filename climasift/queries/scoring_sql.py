"""DuckDB SQL equivalents of the queries in ``queries.scoring``."""

from climasift.queries.common_sql import (
    COLUMNS,
    IS_OUTLIER,
    MESSAGES,
    POINTS,
    SAVED_ZSCORES,
    clipped,
    expand_per_column,
    nearest,
    sound,
    union_per_column,
)

_LABELED_ARCHIVE = f"""
    WITH {clipped("observations", "source_file")}, z AS (SELECT row_id, {SAVED_ZSCORES} FROM clipped),
    {nearest("z", "row_id")},
    readings AS (
        SELECT clipped.*, cluster, sqrt(squared_distance) AS distance FROM clipped JOIN labeled USING (row_id))"""
_LABELED_POINTS = f"WITH {POINTS}, {nearest('points', 'point_id')}"
_UNSCALED = expand_per_column(
    "@ * (SELECT std FROM saved_scales WHERE feature = '@') + (SELECT mean FROM saved_scales WHERE feature = '@') AS @"
)

STANDARDIZED_MESSAGES_CTE = f"{MESSAGES}, {sound('messages')}, z AS (SELECT * REPLACE ({SAVED_ZSCORES}) FROM sound)"

SCORE_OBSERVATIONS = (
    f"{_LABELED_ARCHIVE} SELECT row_id, obs_date, cluster, distance FROM readings"
)

SITE_REGIMES = f"""
    {_LABELED_ARCHIVE}
    SELECT longitude, latitude, sum(n)::BIGINT AS readings, count(*)::INT AS clusters,
           first(cluster ORDER BY n DESC, cluster) AS top_cluster, max(n) / sum(n) AS top_share
    FROM (SELECT longitude, latitude, cluster, count(*) AS n FROM readings GROUP BY ALL) GROUP BY longitude, latitude"""

REGIME_SHARE_BY_MONTH = f"""
    {_LABELED_ARCHIVE}
    SELECT date_trunc('month', obs_date)::DATE AS month_start, cluster, count(*) AS readings,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share,
           avg((max_temperature + min_temperature) / 2) AS avg_temp
    FROM readings GROUP BY month_start, cluster"""

CENTER_MAP_TABLE = f"""
    {_LABELED_POINTS},
    places AS (SELECT cluster_no::INT AS cluster, {_UNSCALED} FROM saved_centers WHERE model_name = 'k8'),
    sizes AS (SELECT cluster, count(*) AS size FROM labeled GROUP BY cluster)
    SELECT places.* REPLACE (exp(precipitation) - 1 AS precipitation, exp(wind) - 1 AS wind),
           coalesce(size, 0) AS count, coalesce(size, 0) / (SELECT sum(size) FROM sizes) AS share
    FROM places LEFT JOIN sizes USING (cluster)"""

CLUSTER_MAP_GRID = f"""
    {_LABELED_POINTS},
    cells AS (
        SELECT 5 * floor(longitude / 5) AS cell_longitude, 5 * floor(latitude / 5) AS cell_latitude,
               cluster, count(*) AS n
        FROM (SELECT cluster, {_UNSCALED} FROM labeled) GROUP BY ALL)
    SELECT cell_longitude, cell_latitude, sum(n)::BIGINT AS count, count(*)::INT AS clusters,
           first(cluster ORDER BY n DESC, cluster) AS top_cluster, max(n) AS top_count
    FROM cells GROUP BY cell_longitude, cell_latitude"""

ZSCORE_WITH_SAVED_SCALES = f"""
    WITH {STANDARDIZED_MESSAGES_CTE} SELECT message_id, {COLUMNS}, {IS_OUTLIER} AS is_outlier FROM z"""

SENDER_DRIFT = f"WITH {STANDARDIZED_MESSAGES_CTE} " + union_per_column(
    """SELECT sender, date_trunc('month', sent_at)::DATE AS month_start, '@' AS feature, count(*) AS count,
    avg(@) AS mean_z, max(abs(@)) AS max_abs_z, count(*) FILTER (abs(@) > 5) AS outlier_count FROM z GROUP BY ALL"""
)

REGIME_TRANSITIONS = f"""
    {_LABELED_ARCHIVE},
    days AS (SELECT longitude, latitude, obs_date, arg_max(cluster, row_id) AS cluster FROM readings GROUP BY ALL)
    SELECT a.cluster AS from_cluster, b.cluster AS to_cluster, count(*) AS transitions,
           count(DISTINCT (a.longitude, a.latitude)) AS sites,
           count(*) / sum(count(*)) OVER (PARTITION BY a.cluster) AS share
    FROM days a JOIN days b ON a.longitude = b.longitude AND a.latitude = b.latitude AND a.obs_date + 1 = b.obs_date
    GROUP BY a.cluster, b.cluster"""
