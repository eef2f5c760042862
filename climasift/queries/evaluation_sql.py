"""DuckDB reference queries for ``queries.evaluation``."""

from climasift.queries.common_sql import (
    COLUMNS,
    POINTS,
    WIDE_POINTS,
    expand_per_column,
    nearest,
    silhouettes,
)

_CURRENT = f"WITH {POINTS}, {nearest('points', 'point_id')}"
_ALL_MODELS = f"WITH {POINTS}, {nearest('points', 'point_id', models='true')}"
_SCORES = silhouettes(
    f"SELECT model_name AS model, point_id AS id, cluster, [{COLUMNS}] AS v FROM labeled"
)
_GIVEN_LABELS = """
    SELECT 0 AS model, vec_id AS id, label AS cluster, embedding::DOUBLE[] AS v FROM wide WHERE label IS NOT NULL"""

ASSIGN_NEAREST = f"{_CURRENT} SELECT point_id, cluster, squared_distance FROM labeled"

CLUSTER_SIZES = (
    f"{_CURRENT} SELECT cluster, count(*) AS count FROM labeled GROUP BY cluster"
)

CLUSTER_FEATURE_MEANS = f"{_CURRENT} SELECT cluster, {expand_per_column('avg(@) AS mean_@')} FROM labeled GROUP BY cluster"

UPDATED_CENTERS = f"{_CURRENT} SELECT cluster, {expand_per_column('avg(@) AS @')}, count(*) AS count FROM labeled GROUP BY cluster"

CLUSTER_PROFILE = f"""
    {_CURRENT}
    SELECT cluster, count(*) AS count, count(*) / (SELECT count(*) FROM points) AS share,
           {expand_per_column("avg(@) AS mean_@")}, {expand_per_column("stddev_pop(@) AS std_@")}
    FROM labeled GROUP BY cluster"""

CLUSTER_EXTREME_POINTS = f"""
    {_CURRENT}
    SELECT cluster, 'nearest' AS side,
           (row_number() OVER (PARTITION BY cluster ORDER BY squared_distance, point_id))::INT AS place,
           point_id, squared_distance
    FROM labeled QUALIFY place <= 10
    UNION ALL
    SELECT cluster, 'farthest',
           (row_number() OVER (PARTITION BY cluster ORDER BY squared_distance DESC, point_id))::INT AS place,
           point_id, squared_distance
    FROM labeled QUALIFY place <= 10"""

MODEL_CROSSTAB = f"""
    {_CURRENT}, {nearest("points", "point_id", "model_name = 'old8'", "stale")},
    pairs AS (
        SELECT stale.cluster AS old_cluster, labeled.cluster AS new_cluster, count(*) AS count
        FROM stale JOIN labeled USING (point_id) GROUP BY ALL)
    SELECT *, count / sum(count) OVER (PARTITION BY old_cluster) AS share_of_old,
           row_number() OVER (PARTITION BY old_cluster ORDER BY count DESC, new_cluster) = 1 AS is_successor
    FROM pairs"""

LLOYD_STEP = f"""
    {_ALL_MODELS},
    means AS (
        SELECT model_name, cluster, {expand_per_column("avg(@) AS @")}, count(*) AS count FROM labeled GROUP BY model_name, cluster),
    moves AS (
        SELECT m.*, list_distance([{expand_per_column("m.@")}], [{expand_per_column("c.@")}]) AS shift
        FROM means m JOIN saved_centers c ON c.model_name = m.model_name AND cluster_no = cluster)
    SELECT *, max(shift) OVER (PARTITION BY model_name) AS max_shift FROM moves"""

MODEL_SHIFTS = f"""
    SELECT model_name, coalesce(max(max_shift), 0) AS max_shift
    FROM saved_centers LEFT JOIN ({LLOYD_STEP}) USING (model_name) GROUP BY model_name"""

SILHOUETTE_BEST_MODEL = f"""
    {_ALL_MODELS}, {_SCORES},
    models AS (
        SELECT model_name, count(*)::INT AS k,
               (SELECT count(*) FROM shapes WHERE model = model_name)::INT AS occupied_clusters,
               (SELECT avg(score ORDER BY id) FROM scores WHERE model = model_name) AS silhouette
        FROM saved_centers GROUP BY model_name)
    SELECT *, silhouette IS NOT NULL
              AND row_number() OVER (ORDER BY silhouette DESC NULLS LAST, k, model_name) = 1 AS is_best
    FROM models"""

BEST_STORED_K = (
    f"SELECT model_name, k, silhouette FROM ({SILHOUETTE_BEST_MODEL}) WHERE is_best"
)

SILHOUETTE_BY_POINT = f"""
    {_CURRENT}, {_SCORES}
    SELECT id AS point_id, cluster, neighbor AS neighbor_cluster, score AS silhouette FROM scores"""

MEAN_SILHOUETTE = f"{_CURRENT}, {_SCORES} SELECT count(*) AS total_points, avg(score) AS silhouette FROM scores"

SILHOUETTE_GIVEN_LABELS = f"""
    WITH {WIDE_POINTS}, {silhouettes(_GIVEN_LABELS, 64)}
    SELECT cluster AS label, count(*) AS count, avg(score) AS silhouette,
           (SELECT avg(score) FROM scores) AS overall_silhouette
    FROM scores GROUP BY cluster"""
