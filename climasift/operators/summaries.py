"""Summary tables for labeled points. Each aggregates the data before ranking or comparing it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from climasift.frames import aggregate, aggregate_row, select, with_columns
from climasift.functions.sql import case, literal, quote
from climasift.operators.centers import collect_model_rows
from climasift.operators.statistics import moment_exprs
from climasift.storage import checkpoint


def cluster_sizes(labeled_df: DataFrame) -> DataFrame:
    """Return the ``count`` of points in each non-empty cluster."""
    return aggregate(labeled_df, ["cluster"], {"count": "count(*)"})


def cluster_feature_means(labeled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``mean_<feature>`` for each non-empty cluster."""
    return aggregate(
        labeled_df,
        ["cluster"],
        {f"mean_{name}": f"avg({quote(name)})" for name in features},
    )


def update_centroids(labeled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each non-empty cluster's centroid and ``count``, keeping the feature names. Supports streaming input."""
    return aggregate(
        labeled_df,
        ["cluster"],
        {**{name: f"avg({quote(name)})" for name in features}, "count": "count(*)"},
    )


def cluster_profile(labeled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each non-empty cluster's ``count``, ``share`` of all points, and per-feature mean and population std."""
    stat_exprs = {
        f"{moment}_{name}": moment_exprs(quote(name))[moment]
        for moment in ("mean", "std")
        for name in features
    }
    profile_df = checkpoint(
        aggregate(labeled_df, ["cluster"], {"count": "count(*)", **stat_exprs})
    )
    (total,) = aggregate_row(profile_df, {"total": "sum(count)"})
    return select(
        profile_df,
        ["cluster", "count"],
        {"share": f"count / {literal(total)}", **{n: quote(n) for n in stat_exprs}},
    )


def extreme_points(labeled_df: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return each cluster's ``top_n`` nearest and farthest points by ``squared_distance``.

    Ties are broken by lowest key. Ranking requires a sort, so a first pass computes distance bounds
    that are guaranteed to include the top N, and only points within them are ranked. If many points
    tie, Spark still applies the limit within each task before the shuffle.
    """
    signed_df = labeled_df.selectExpr(
        "cluster", quote(key), "squared_distance", "explode(array(1, -1)) AS sign"
    )
    scored_df = with_columns(signed_df, {"badness": "sign * squared_distance"})
    # Hash bucket minima come from distinct points, so the n-th smallest is an upper bound on the value at rank n.
    bucketed_df = with_columns(
        scored_df, {"heat": f"pmod(xxhash64({quote(key)}), {4 * top_n})"}
    )
    bucket_minima_df = aggregate(
        bucketed_df, ["cluster", "sign", "heat"], {"badness": "min(badness)"}
    )
    bound_expr = (
        f"coalesce(get(sort_array(collect_list(badness)), {top_n - 1}), double('inf'))"
    )
    bounds_df = aggregate(bucket_minima_df, ["cluster", "sign"], {"bound": bound_expr})
    candidates_df = scored_df.where(
        f"badness <= {_distance_bound_expr(collect_model_rows(bounds_df))}"
    )

    rank_expr = (
        f"row_number() OVER (PARTITION BY cluster, sign ORDER BY badness, {quote(key)})"
    )
    ranked_df = with_columns(
        candidates_df,
        {"side": "IF(sign = 1, 'nearest', 'farthest')", "place": rank_expr},
    )
    return select(
        ranked_df.where(f"place <= {top_n}"),
        ["cluster", "side", "place", key, "squared_distance"],
    )


def _distance_bound_expr(bounds: Sequence[Row]) -> str:
    return case(
        (f"cluster = {cluster} AND sign = {sign}", literal(bound))
        for cluster, sign, bound in bounds
    )


def crosstab(labeled_df: DataFrame, old_label: str, new_label: str) -> DataFrame:
    """Cross-tabulate two clusterings, flagging the most frequent new cluster as each old cluster's successor."""
    counts_df = aggregate(labeled_df, [old_label, new_label], {"count": "count(*)"})
    window = f"OVER (PARTITION BY {quote(old_label)} ORDER BY count DESC, {quote(new_label)})"
    share_expr = f"count / sum(count) OVER (PARTITION BY {quote(old_label)})"
    return with_columns(
        counts_df,
        {"share_of_old": share_expr, "is_successor": f"row_number() {window} = 1"},
    )


def dominant_cluster(labeled_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ``count``, number of distinct ``clusters``, ``top_cluster`` and ``top_count``.

    The top cluster is the most frequent one, with ties broken by lowest cluster ID.
    """
    counts_df = aggregate(labeled_df, [*by, "cluster"], {"points": "count(*)"})
    agg_exprs = {
        "count": "sum(points)",
        "clusters": "int(count(*))",
        "top_cluster": "min_by(cluster, struct(-points, cluster))",
        "top_count": "max(points)",
    }
    return aggregate(counts_df, by, agg_exprs)


def cluster_shares(
    labeled_df: DataFrame, by: str, agg_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute the ``count``, within-group ``share`` and any additional aggregates per group and cluster."""
    agg_exprs = agg_exprs or {}
    counts_df = aggregate(
        labeled_df, [by, "cluster"], {"count": "count(*)", **agg_exprs}
    )
    share_expr = f"count / sum(count) OVER (PARTITION BY {quote(by)})"
    return select(
        counts_df,
        [by, "cluster", "count"],
        {"share": share_expr, **{name: quote(name) for name in agg_exprs}},
    )


def silhouette_by_cluster(scored_df: DataFrame, label: str = "cluster") -> DataFrame:
    """Aggregate per-point ``silhouette`` scores into each cluster's ``count`` and mean, plus the overall mean."""
    clusters_df = checkpoint(
        aggregate(
            scored_df, [label], {"count": "count(*)", "silhouette": "avg(silhouette)"}
        )
    )
    (overall_mean,) = aggregate_row(
        clusters_df, {"overall": "sum(count * silhouette) / sum(count)"}
    )
    return with_columns(
        clusters_df, {"overall_silhouette": f"double({literal(overall_mean)})"}
    )
