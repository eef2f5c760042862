"""DuckDB SQL equivalents of the queries in ``queries.training``."""

from climasift.queries.common_sql import (
    COLUMNS,
    FINAL_SUMMARY,
    FIRST_SIX_CENTERS,
    IS_OUTLIER,
    POINTS,
    WIDE_POINTS,
    expand_per_column,
    lloyd,
    ranked_vectors,
    silhouettes,
    sound,
    unpack_vector,
    zfiltered,
)

_VECTORS = ranked_vectors("points", "point_id")
_DEFAULT_RUN = f"WITH RECURSIVE {POINTS}, {lloyd(_VECTORS, FIRST_SIX_CENTERS)}"
_STALE_CENTERS = f"""
    SELECT model_name AS model, cluster_no AS cluster, [{COLUMNS}] AS center FROM saved_centers WHERE model = 'old8'"""
_FIRST_K_CENTERS = """
    SELECT k AS model, id - 1 AS cluster, v AS center FROM vectors, ks
    WHERE id <= k AND k <= (SELECT count(*) FROM vectors)"""

ZFILTER_TO_LLOYD_FLOW = f"""
    WITH RECURSIVE {zfiltered("observations")}, {lloyd(ranked_vectors("kept", "row_id"), FIRST_SIX_CENTERS)} {FINAL_SUMMARY}"""

FIRST_STARTING_POINTS = f"""
    WITH {POINTS} SELECT (id - 1)::INT AS cluster, {unpack_vector('v[@]')} FROM ({_VECTORS}) WHERE id <= 6"""

LLOYD_HISTORY = f"""
    {_DEFAULT_RUN}
    SELECT step AS round_no, if(run.max_shift < 1e-9, 0, run.max_shift) AS max_shift, sum(cost) AS cost,
           run.max_shift <= 0.001 AS converged
    FROM run WHERE step > 0 GROUP BY step, run.max_shift"""

LLOYD_LAST_CENTERS = (
    f"{_DEFAULT_RUN} SELECT cluster, {unpack_vector('center[@]')} FROM last"
)

LLOYD_FINAL_SUMMARY = f"{_DEFAULT_RUN} {FINAL_SUMMARY}"

LLOYD_RESUME_JOB = f"{_DEFAULT_RUN} SELECT *, (SELECT max(step) FROM last) AS rounds FROM ({FINAL_SUMMARY})"

LLOYD_WARM_START = f"""
    WITH RECURSIVE {POINTS}, {lloyd(_VECTORS, _STALE_CENTERS)}
    SELECT last.cluster, {unpack_vector("last.center[@]")}, count,
           list_distance(last.center, stale.center) AS drift, step AS rounds
    FROM last JOIN ({_STALE_CENTERS}) stale USING (cluster)"""

LLOYD_WIDE_VECTORS = f"""
    WITH RECURSIVE {WIDE_POINTS}, {lloyd(ranked_vectors("wide", "vec_id", "embedding"), FIRST_SIX_CENTERS, 64)}
    SELECT cluster, dimension::INT AS dimension, avg(v[dimension + 1]) AS mean_value, count(*) AS count
    FROM assigned, range(64) dimensions(dimension) GROUP BY ALL"""

LLOYD_SWEEP_K = f"""
    WITH RECURSIVE {POINTS}, ks AS (SELECT unnest([3, 4, 5, 6, 7, 8, 9, 10, 12, 15]) AS k),
    {lloyd(_VECTORS, _FIRST_K_CENTERS)}, {silhouettes("SELECT * FROM assigned")},
    outcomes AS (
        SELECT k, (SELECT max(step) FROM last WHERE model = k) AS rounds,
               (SELECT sum(d) FROM assigned WHERE model = k) AS cost,
               (SELECT avg(score) FROM scores WHERE model = k) AS silhouette
        FROM ks)
    SELECT *, silhouette IS NOT NULL AND row_number() OVER (ORDER BY silhouette DESC NULLS LAST, k) = 1 AS is_best
    FROM outcomes"""

_TRAIN_ZSCORES = expand_per_column(
    "(@ - avg(@) FILTER (period = 'train') OVER ())"
    " / greatest(stddev_pop(@) FILTER (period = 'train') OVER (), 1e-8) AS @"
)
_FIRST_SIX_DISTINCT = """
    SELECT 6 AS model, row_number() OVER (ORDER BY min(id)) - 1 AS cluster, v AS center FROM vectors
    GROUP BY v QUALIFY cluster < 6"""

REGIME_HOLDOUT_JOB = f"""
    WITH RECURSIVE {sound("observations")},
    dated AS (SELECT *, if(obs_date < '2022-01-01', 'train', 'test') AS period FROM sound WHERE obs_date IS NOT NULL),
    kept AS MATERIALIZED (SELECT * FROM (SELECT row_id, period, {_TRAIN_ZSCORES} FROM dated) WHERE NOT {IS_OUTLIER}),
    {lloyd(ranked_vectors("kept WHERE period = 'train'", "row_id"), _FIRST_SIX_DISTINCT)},
    labeled AS (
        SELECT period, cluster, list_distance([{COLUMNS}], center) AS distance FROM kept, last
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, cluster) = 1)
    SELECT period, cluster, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY period) AS share,
           avg(distance) AS mean_distance
    FROM labeled GROUP BY period, cluster"""
