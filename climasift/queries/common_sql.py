"""Shared SQL fragments and common table expressions (CTEs) for the DuckDB reference queries.

They implement the definitions as directly as possible, with full sorts and joins, and share no
logic with the Spark code under test.
"""

from __future__ import annotations

from collections.abc import Sequence

from climasift.presets import FEATURES, MEASURES, NUMERIC_COLUMNS


def expand_per_column(
    template: str, columns: Sequence[object] = FEATURES, separator: str = ", "
) -> str:
    """Render the template once per column, replacing ``@`` with the column, and join the results."""
    return separator.join(template.replace("@", str(column)) for column in columns)


def union_per_column(template: str, columns: Sequence[str] = FEATURES) -> str:
    """Render one query per column and combine them with ``UNION ALL``."""
    return expand_per_column(f"({template})", columns, " UNION ALL ")


def marked(table: str, columns: Sequence[str] = FEATURES, codes: str = "-9999") -> str:
    """Build a query that replaces sentinel and non-finite values with null."""
    return f"SELECT * REPLACE ({expand_per_column(f'if(isfinite(@) AND @ NOT IN ({codes}), @, NULL) AS @', columns)}) FROM {table}"


ALL_CODES = "-9999, -999, -99"
COLUMNS = expand_per_column("@")
IS_COMPLETE = expand_per_column("@ IS NOT NULL", separator=" AND ")
IS_OUTLIER = f"greatest({expand_per_column('abs(@)')}) > 5"
NULLIFIED = f"marked AS ({marked('observations', NUMERIC_COLUMNS)})"
MESSAGES = "messages AS (SELECT DISTINCT * FROM observation_feed)"
POINTS = f"""
    points AS (
        SELECT point_id, {expand_per_column("@::DOUBLE AS @")} FROM feature_points
        WHERE {expand_per_column("isfinite(@)", separator=" AND ")})"""

_CLAMPED = """
    least(greatest(longitude, -180), 180) AS longitude, least(greatest(latitude, -90), 90) AS latitude,
    least(greatest(max_temperature, -50), 60) AS max_temperature,
    least(greatest(min_temperature, -50), 60) AS min_temperature,
    ln(1 + greatest(precipitation, 0)) AS precipitation, ln(1 + greatest(wind, 0)) AS wind"""


def clipped(table: str, source_col: str) -> str:
    """Build the clipping pipeline's CTEs, with the output in ``clipped``."""
    return f"""
    uncoded AS ({marked(table, codes=ALL_CODES)}),
    units AS (SELECT {source_col}, quantile_cont(relative_humidity, 0.99) > 1.5 AS is_percent FROM uncoded GROUP BY ALL),
    clipped AS (
        SELECT * REPLACE ({_CLAMPED},
            if(is_percent, least(greatest(relative_humidity, 0), 100) / 100, relative_humidity) AS relative_humidity)
        FROM uncoded JOIN units USING ({source_col}) WHERE {IS_COMPLETE})"""


def feature_stats_sql(table: str, std_expr: str = "stddev_pop(@)") -> str:
    """Build a query that returns one row of statistics per feature with non-null values."""
    return union_per_column(
        f"""SELECT '@' AS feature, count(@) AS count, avg(@) AS mean, {std_expr} AS std, min(@) AS min, max(@) AS max
        FROM {table} HAVING count(@) > 0"""
    )


UNIT_STD = "if(stddev_pop(@) = 0, 1, stddev_pop(@))"
FLOORED_STD = "greatest(stddev_pop(@), 1e-8)"


def sound(table: str) -> str:
    """Build the CTEs ``screened`` (all rows with a validation status) and ``sound`` (valid rows in model units)."""
    return f"""
    screened AS (
        SELECT *, CASE WHEN min_temperature > max_temperature THEN 'inverted'
                       WHEN {IS_COMPLETE} THEN 'sound' ELSE 'incomplete' END AS status
        FROM ({marked(table)})),
    sound AS (
        SELECT * REPLACE ({_CLAMPED}, least(greatest(relative_humidity, 0), 100) AS relative_humidity)
        FROM screened WHERE status = 'sound')"""


def zfiltered(table: str) -> str:
    """Extend :func:`sound` with the CTEs ``z`` (z-scores) and ``kept`` (rows within the threshold)."""
    z_exprs = expand_per_column(
        "(@ - avg(@) OVER ()) / greatest(stddev_pop(@) OVER (), 1e-8) AS @"
    )
    return f"{sound(table)}, z AS (SELECT * REPLACE ({z_exprs}) FROM sound), kept AS (SELECT * FROM z WHERE NOT {IS_OUTLIER})"


def trimmed(table: str) -> str:
    """Build percentile trimming CTEs: ``bounds_<measure>`` and ``after_<measure>`` per measure, then ``trimmed``."""
    ctes = []
    for name in MEASURES:
        ctes.append(
            f"""
        bounds_{name} AS (
            SELECT count(*) AS rows_before,
                   list({name} ORDER BY {name})[(count(*) + 99) // 100] AS q_low,
                   list({name} ORDER BY {name})[(99 * count(*) + 99) // 100] AS q_high
            FROM {table}),
        after_{name} AS MATERIALIZED (
            SELECT t.* FROM {table} t, bounds_{name} WHERE q_low IS NULL OR {name} BETWEEN q_low AND q_high)"""
        )
        table = f"after_{name}"
    return f"{', '.join(ctes)}, trimmed AS (SELECT * FROM {table})"


IMPUTED = f"""
    {NULLIFIED},
    distinct_rows AS (
        SELECT * FROM marked
        QUALIFY row_number() OVER (PARTITION BY obs_date, remark, {expand_per_column("@", NUMERIC_COLUMNS)} ORDER BY row_id) = 1),
    ordered AS (SELECT * FROM distinct_rows WHERE max_temperature >= min_temperature),
    filled AS MATERIALIZED (
        SELECT * REPLACE ({expand_per_column("coalesce(@, avg(@) OVER ()) AS @", NUMERIC_COLUMNS)}) FROM ordered),
    {trimmed("filled")}"""

SAVED_ZSCORES = expand_per_column(
    "(@ - (SELECT mean FROM saved_scales WHERE feature = '@'))"
    " / (SELECT std FROM saved_scales WHERE feature = '@') AS @"
)


def nearest(
    table: str,
    key_col: str,
    models: str = "model_name = 'k8'",
    cte_name: str = "labeled",
) -> str:
    """Build a CTE of each row's nearest centroid per model: ``model_name``, ``cluster`` and ``squared_distance``."""
    return f"""
    {cte_name} AS MATERIALIZED (
        SELECT p.*, model_name, cluster_no::INT AS cluster,
               {expand_per_column("(p.@ - c.@) * (p.@ - c.@)", separator=" + ")} AS squared_distance
        FROM {table} p, saved_centers c WHERE {models}
        QUALIFY row_number() OVER (PARTITION BY model_name, {key_col} ORDER BY squared_distance, cluster) = 1)"""


def squared_distance(left: str, right: str, num_dims: int) -> str:
    """Build an expression for the squared Euclidean distance between two vectors."""
    return expand_per_column(
        f"({left}[@] - {right}[@]) * ({left}[@] - {right}[@])",
        range(1, num_dims + 1),
        " + ",
    )


def mean_vector(num_dims: int, order_clause: str = "") -> str:
    """Build an aggregate expression for the element-wise mean of the list column ``v``."""
    return f"[{expand_per_column(f'avg(v[@] {order_clause})', range(1, num_dims + 1))}]"


def silhouettes(members_query: str, num_dims: int = len(FEATURES)) -> str:
    """Build CTEs ending in ``scores``, which holds each point's neighboring cluster and silhouette score.

    ``members_query`` must return ``model``, ``id``, ``cluster`` and ``v``. Summation order is
    deterministic so that identical models tie exactly.
    """
    return f"""
    members AS MATERIALIZED ({members_query}),
    shapes AS (
        SELECT model, cluster AS other, count(*) AS size, {mean_vector(num_dims, "ORDER BY id")} AS mean,
               avg(list_dot_product(v, v) ORDER BY id) AS norm
        FROM members GROUP BY ALL),
    reach AS (
        SELECT model, id, cluster, other, size, list_dot_product(v, v) + norm - 2 * list_dot_product(v, mean) AS d
        FROM members JOIN shapes USING (model)),
    sides AS (
        SELECT model, id, cluster,
               any_value(d * size / (size - 1)) FILTER (other = cluster AND size > 1) AS a,
               min(d) FILTER (other != cluster) AS b,
               arg_min(other, (d, other)) FILTER (other != cluster) AS neighbor
        FROM reach GROUP BY ALL),
    scores AS (
        SELECT *,
               CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS score
        FROM sides)"""


def lloyd(
    vectors_query: str, initial_centers_query: str, num_dims: int = len(FEATURES)
) -> str:
    """Build the CTEs for Lloyd's algorithm, for use in a ``WITH RECURSIVE`` clause.

    ``vectors_query`` must return ``id`` and ``v``; ``initial_centers_query`` must return ``model``,
    ``cluster`` and ``center``. Defines ``run`` (all iterations), ``last`` (each model's final iteration)
    and ``assigned`` (points assigned to the final centroids).
    """

    def build_assignment_sql(centers_table: str) -> str:
        return f"""
        SELECT model, id, any_value(v) AS v, arg_min(cluster, (d, cluster)) AS cluster, min(d) AS d
        FROM (SELECT model, id, v, cluster, {squared_distance("v", "center", num_dims)} AS d FROM vectors, {centers_table})
        GROUP BY model, id"""

    return f"""
    vectors AS MATERIALIZED ({vectors_query}),
    run AS (
        SELECT model, cluster::INT AS cluster, center, 0 AS step,
               0::BIGINT AS count, 0::DOUBLE AS cost, 'inf'::DOUBLE AS max_shift
        FROM ({initial_centers_query})
        UNION ALL (
            WITH moving AS (SELECT model, cluster, center, step FROM run WHERE step < 20 AND max_shift > 0.001),
            means AS (
                SELECT model, cluster, {mean_vector(num_dims)} AS mean, count(*) AS count, sum(d) AS cost
                FROM ({build_assignment_sql("moving")}) GROUP BY ALL)
            SELECT model, cluster, coalesce(mean, center), step + 1, coalesce(count, 0), coalesce(cost, 0),
                   max(list_distance(coalesce(mean, center), center)) OVER (PARTITION BY model)
            FROM moving LEFT JOIN means USING (model, cluster))),
    last AS (SELECT * FROM run QUALIFY step = max(step) OVER (PARTITION BY model)),
    assigned AS MATERIALIZED ({build_assignment_sql("last")})"""


def ranked_vectors(table: str, order_by: str, vector_expr: str = f"[{COLUMNS}]") -> str:
    """Build a query that returns each point as vector ``v``, with its row number as ``id``."""
    return f"SELECT row_number() OVER (ORDER BY {order_by}) AS id, {vector_expr}::DOUBLE[] AS v FROM {table}"


def unpack_vector(template: str) -> str:
    """Build one column expression per feature, replacing ``@`` with the feature's 1-based list index."""
    return ", ".join(
        f"{template.replace('@', str(i))} AS {name}"
        for i, name in enumerate(FEATURES, start=1)
    )


FIRST_SIX_CENTERS = (
    "SELECT 6 AS model, id - 1 AS cluster, v AS center FROM vectors WHERE id <= 6"
)
FINAL_SUMMARY = f"SELECT cluster, {unpack_vector('avg(v[@])')}, count(*) AS count FROM assigned GROUP BY cluster"
WIDE_POINTS = """
    wide AS (SELECT * FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)"""
