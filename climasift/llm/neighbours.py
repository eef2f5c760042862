"""Approximate nearest neighbours by inner product, on a graph built by NN-descent (Dong, Charikar and Li, 2011).

The graph, its vectors and the search state are all DataFrames. Graph construction groups each node's forward and
reverse neighbours into a *neighbourhood* and compares its members pairwise to find closer neighbours. Search joins
each query's best unvisited nodes with their neighbourhoods. The graph is never broadcast, and no task needs more
than one neighbourhood at a time.

Vectors keep their input precision throughout these joins, because rounding could change the ranking of
near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climasift.frames import aggregate, aggregate_row, with_columns
from climasift.functions.sql import array
from climasift.llm.arrays import find_equal_runs, chunk_batches_by_key
from climasift.llm.tables import materialize, materialize_lookup

BEAM_WIDTH = 192
_CANDIDATES_SCHEMA = "owner long, node long, score double"
_NO_SCORE = "double('-inf')"
_CANDIDATES_PER_MEMBER = 2
_RANDOM_LINKS = 1
_ENTRY_NODES = 256
_ENTRIES_PER_QUERY = 4
_QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph with one node per distinct vector, identified by its smallest ``vec_id``."""

    nodes: DataFrame
    """Each ``node`` with its ``embedding``, the packed ``vector``, and the smallest ``vec_ids`` that share it."""
    edges: DataFrame
    """The nearest neighbours of each ``owner`` node, by ``rank``."""
    neighbourhoods: DataFrame
    """The ``members`` of each ``center`` with their vectors, so that each search step needs a single join."""
    dimensions: int
    max_results: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = BEAM_WIDTH,
        tolerance: float = 0.02,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query, excluding its own ``vec_id``.

        Returns ``query_id``, ``rank``, ``vec_id`` and the inner product as ``score``; ties go to the smaller id.
        Beam search starts at the query's own vector if it is in the graph, or at a few random nodes otherwise. It
        keeps and expands the top ``beam_width`` nodes until the unvisited fraction across all beams is at most
        ``tolerance``. Queries are validated like the indexed rows, and duplicate queries are dropped.
        """
        if k > self.max_results:
            raise ValueError(
                f"The graph was built for at most {self.max_results} results"
            )
        beam_width = max(beam_width, 2 * k)
        valid_queries = materialize(select_valid_vectors(queries).distinct(), "queries")
        query_vectors = aggregate(valid_queries, ["embedding"], {"askers": "count(*)"})
        query_vectors = with_columns(
            query_vectors, {"owner": "monotonically_increasing_id()"}
        )
        query_vectors = materialize(
            _with_packed_vectors(query_vectors, self.dimensions), "probes"
        )
        owners = query_vectors.select("owner", "vector")
        beams = self._starts(query_vectors)

        # Salt the grouping key to bound the number of queries per group, even for hot nodes.
        num_salts = max(math.ceil(query_vectors.count() / _QUERY_BATCH_SIZE), 1)
        while True:
            frontier = (
                beams.where("fresh")
                .select("owner", "node")
                .join(_with_score_thresholds(owners, beams, beam_width), "owner")
            )
            frontier = with_columns(
                frontier,
                {"center": "node", "group": f"pmod(xxhash64(owner), {num_salts})"},
            )
            frontier = aggregate(
                frontier,
                ["center", "group"],
                {"visitors": "collect_list(struct(owner, floor, vector))"},
            )
            candidates = _score_neighbourhoods(
                frontier.join(self.neighbourhoods, "center")
            )
            beams = _merge_top_k(beams, candidates, beam_width)
            if _update_rate(beams) <= tolerance:
                break

        beam_nodes = beams.join(
            self.nodes.selectExpr("node", "embedding AS candidate", "vec_ids"), "node"
        )
        products_sql = "zip_with(embedding, candidate, (x, y) -> coalesce(double(x) * double(y), 0D))"
        score_sql = (
            f"aggregate({products_sql}, 0D, (total, product) -> total + product)"
        )
        scored = beam_nodes.join(query_vectors, "owner").selectExpr(
            "owner", f"{score_sql} AS score", "vec_ids"
        )
        top_k = _merge_top_k(
            None, scored.selectExpr("owner", "explode(vec_ids) AS node", "score"), k + 1
        )
        results = _join_results_to_queries(top_k, query_vectors, valid_queries).where(
            "node != vec_id"
        )
        rank_sql = "row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, node)"
        ranked = results.selectExpr(
            "vec_id AS query_id", f"{rank_sql} AS rank", "node AS vec_id", "score"
        )
        return ranked.where(f"rank <= {k}")

    def _starts(self, query_vectors: DataFrame) -> DataFrame:
        """Return the initial beam for each distinct query vector."""
        entry_rows = (
            self.nodes.select("node").orderBy(F.xxhash64("node")).take(_ENTRY_NODES)
        )
        entries_sql = array([f"{row.node}L" for row in entry_rows] or ["0L"])
        indices = (
            f"int(pmod(xxhash64({seed}, embedding), {len(entry_rows) or 1}))"
            for seed in range(_ENTRIES_PER_QUERY)
        )
        nodes_sql = f"explode(IF(node IS NULL, transform({array(indices)}, pick -> {entries_sql}[pick]), array(node)))"
        joined = query_vectors.join(self.nodes, "embedding", "left")
        return joined.selectExpr(
            "owner",
            f"{nodes_sql} AS node",
            f"{_NO_SCORE} AS score",
            "true AS fresh",
            "1 AS rank",
        )


def build_graph(
    embeddings: DataFrame,
    max_results: int = 20,
    degree: int = 32,
    max_iterations: int | None = None,
    tolerance: float = 0.1,
) -> NeighbourGraph:
    """Link each distinct ``embedding`` to its approximate ``degree`` nearest neighbours, starting from random groups.

    Stops when the fraction of new edges is at most ``tolerance``, or after ``max_iterations``, which by default
    grows logarithmically with the node count. Rows with a null id are dropped, as are vectors that are null,
    all zero, or have a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows count
    once, and other columns are ignored.
    """
    dimensions = aggregate_row(
        select_valid_vectors(embeddings), {"most": "coalesce(max(size(embedding)), 1)"}
    ).most
    # Ties go to the smaller id, so only the first few duplicates of a vector can appear in the results.
    rank_sql = "dense_rank() OVER (PARTITION BY embedding ORDER BY vec_id)"
    lowest_ids = with_columns(
        select_valid_vectors(embeddings), {"place": rank_sql}
    ).where(f"place <= {max_results + 1}")
    nodes = aggregate(
        lowest_ids,
        ["embedding"],
        {"node": "min(vec_id)", "vec_ids": "collect_set(vec_id)"},
    )
    nodes = materialize(_with_packed_vectors(nodes, dimensions), "nodes")
    owners = nodes.selectExpr("node AS owner", "vector")
    num_nodes = nodes.count()

    # Assign each node to two random groups, so that their overlap connects the graph.
    num_groups = max(math.ceil(num_nodes / (degree + 1)), 1)
    centers_sql = ", ".join(
        f"{seed * num_groups} + pmod(xxhash64({seed}, owner), {num_groups})"
        for seed in range(2)
    )
    initial_members = with_columns(
        owners, {"center": f"explode(array({centers_sql}))", "floor": _NO_SCORE}
    )
    edges = _merge_top_k(
        None,
        _local_join(initial_members, degree if num_groups == 1 else degree // 2),
        degree,
    )
    random_links = edges.where(f"rank <= {_RANDOM_LINKS}").selectExpr(
        "owner AS center", "node AS owner"
    )

    for _ in range(
        math.ceil(math.log(num_groups, 8)) if max_iterations is None else max_iterations
    ):
        members = _build_neighbourhoods(edges, degree).join(
            _with_score_thresholds(owners, edges, degree), "owner"
        )
        edges = _merge_top_k(
            edges, _local_join(members, _CANDIDATES_PER_MEMBER), degree
        )
        if _update_rate(edges) <= tolerance:
            break

    members = (
        _build_neighbourhoods(edges, degree)
        .union(random_links)
        .union(owners.select("owner", "owner"))
        .distinct()
    )
    aggregations = {"members": "collect_list(struct(owner AS node, vector))"}
    neighbourhoods = materialize(
        aggregate(members.join(owners, "owner"), ["center"], aggregations),
        "neighbourhoods",
    )
    return NeighbourGraph(nodes, edges, neighbourhoods, dimensions, max_results)


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a finite, non-zero vector."""
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    return embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {is_valid}"
    )


def _with_packed_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Serialize ``embedding`` losslessly into ``vector``: one byte for the item size, then the components."""
    item_size = 4 if dict(df.dtypes)["embedding"] == "array<float>" else 8

    def pack_vector(values: np.ndarray) -> bytes:
        return bytes([item_size]) + values[:dimensions].astype(
            f"<f{item_size}"
        ).tobytes().ljust(dimensions * item_size, b"\0")

    def pack_batch(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [pack_vector(row.values.to_numpy()) for row in embeddings], pa.binary()
        )

    return df.withColumn("vector", F.arrow_udf(pack_batch, "binary")("embedding"))


def _unpack_vectors(vectors: pa.Array) -> np.ndarray:
    """Deserialize packed vectors into a float64 matrix with one row per vector."""
    width = len(vectors[0].as_py())
    fixed = vectors.cast(pa.binary(width))
    rows = np.frombuffer(
        fixed.buffers()[1], np.int8, len(fixed) * width, fixed.offset * width
    ).reshape(-1, width)
    return rows[:, 1:].copy().view(f"<f{rows[0, 0]}").astype(np.float64, copy=False)


def _build_neighbourhoods(edges: DataFrame, degree: int) -> DataFrame:
    """Pair each ``center`` with its forward neighbours and its top ``degree`` reverse neighbours."""
    rank_sql = (
        "row_number() OVER (PARTITION BY node ORDER BY rank, xxhash64(owner, node))"
    )
    reverse_edges = with_columns(edges, {"place": rank_sql}).where(f"place <= {degree}")
    return edges.selectExpr("owner AS center", "node AS owner").union(
        reverse_edges.select("node", "owner")
    )


def _with_score_thresholds(owners: DataFrame, top_k: DataFrame, size: int) -> DataFrame:
    """Add ``floor``, the minimum score a candidate needs to enter each owner's top ``size``."""
    thresholds = top_k.where(f"rank = {size}").selectExpr("owner", "score AS floor")
    return with_columns(
        owners.join(thresholds, "owner", "left"),
        {"floor": f"coalesce(floor, {_NO_SCORE})"},
    )


def _merge_top_k(
    existing: DataFrame | None, candidates: DataFrame, size: int
) -> DataFrame:
    """Return each owner's top ``size`` nodes by ``rank``, flagging those not in ``existing`` as ``fresh``."""
    combined = with_columns(candidates, {"fresh": "true"})
    if existing is not None:
        combined = combined.union(
            existing.selectExpr("owner", "node", "score", "false")
        )
    deduplicated = aggregate(
        combined, ["owner", "node"], {"score": "max(score)", "fresh": "min(fresh)"}
    )
    ranked = with_columns(
        deduplicated,
        {"rank": "row_number() OVER (PARTITION BY owner ORDER BY score DESC, node)"},
    )
    return materialize(ranked.where(f"rank <= {size}"), "best")


def _join_results_to_queries(
    results: DataFrame, query_vectors: DataFrame, queries: DataFrame
) -> DataFrame:
    """Join per-vector results back to the queries, avoiding skew when many queries share a vector."""
    neighbours = aggregate(
        results, ["owner"], {"nearest": "collect_list(struct(node, score))"}
    )
    results_by_vector = query_vectors.join(neighbours, "owner").select(
        "embedding", "askers", "nearest"
    )
    joined = materialize_lookup(results_by_vector, "embedding", "askers").join(
        queries, {"nearest": "nearest"}
    )
    return joined.selectExpr("vec_id", "inline(nearest)")


def _update_rate(top_k: DataFrame) -> float:
    return aggregate_row(top_k, {"share": "coalesce(avg(int(fresh)), 0)"}).share


def _local_join(members: DataFrame, k: int) -> DataFrame:
    """Return each member's ``k`` nearest candidates within a neighbourhood that meet its score threshold."""

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches_by_key(batches, "center", "vector", 2**21):
            vectors = _unpack_vectors(batch["vector"])
            thresholds = batch["floor"].to_numpy()
            ids, candidates = batch["owner"].to_numpy(), []
            for start, length in zip(
                *find_equal_runs(batch["center"].to_numpy()), strict=True
            ):
                group = start + find_equal_runs(ids[start : start + length])[0]
                scores = vectors[group] @ vectors[group].T
                np.fill_diagonal(scores, -np.inf)
                cutoffs = np.maximum(
                    thresholds[group], np.sort(scores)[:, -min(k, len(group))]
                )
                rows, columns = np.nonzero(
                    (scores >= cutoffs[:, None]) & (group[:, None] != group)
                )
                candidates.append(
                    (ids[group[rows]], ids[group[columns]], scores[rows, columns])
                )
            yield _to_candidate_batch(candidates)

    return (
        members.repartition("center")
        .sortWithinPartitions("center", "owner")
        .mapInArrow(score_pairs, _CANDIDATES_SCHEMA)
    )


def _score_neighbourhoods(query_neighbourhoods: DataFrame) -> DataFrame:
    """Score neighbourhood members against each visiting query and keep those that meet its score threshold."""

    def score_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            queries = batch["visitors"].flatten()
            members = batch["members"].flatten()
            query_vectors = _unpack_vectors(queries.field("vector"))
            member_vectors = _unpack_vectors(members.field("vector"))
            owners = queries.field("owner").to_numpy()
            thresholds = queries.field("floor").to_numpy()
            nodes = members.field("node").to_numpy()
            candidates = []
            for query_slice, member_slice in zip(
                _iter_slices(batch["visitors"]),
                _iter_slices(batch["members"]),
                strict=True,
            ):
                scores = query_vectors[query_slice] @ member_vectors[member_slice].T
                rows, columns = np.nonzero(scores >= thresholds[query_slice, None])
                candidates.append(
                    (
                        owners[query_slice][rows],
                        nodes[member_slice][columns],
                        scores[rows, columns],
                    )
                )
            yield _to_candidate_batch(candidates)

    return query_neighbourhoods.select("visitors", "members").mapInArrow(
        score_members, _CANDIDATES_SCHEMA
    )


def _iter_slices(column: pa.ListArray) -> Iterator[slice]:
    bounds = (column.offsets.to_numpy() - column.offsets[0].as_py()).tolist()
    return map(slice, bounds, bounds[1:])


def _to_candidate_batch(
    candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*candidates, strict=True)],
        ["owner", "node", "score"],
    )
