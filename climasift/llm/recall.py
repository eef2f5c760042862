"""Estimate the recall of an approximate nearest neighbour search against brute force on a sample of queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climasift.frames import aggregate_row, with_columns
from climasift.llm.neighbours import select_valid_vectors
from climasift.operators.sampling import sample_n


def estimate_recall(
    embeddings: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = 256,
) -> float | None:
    """Return the fraction of the true ``k`` nearest neighbours found in ``results``, or None if there are none.

    The ground truth comes from scoring up to ``max_queries`` randomly sampled queries against every row, in batches.
    """
    sample = sample_n(
        select_valid_vectors(queries).distinct(), max_queries, "vec_id"
    ).toArrow()
    if not len(sample):
        return None
    query_ids = sample["vec_id"].to_numpy()
    query_matrix = _to_matrix(sample["embedding"], max(map(len, sample["embedding"])))

    def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, rows = np.unique(batch["vec_id"].to_numpy(), return_index=True)
            # Unlike a matrix product, einsum gives duplicate vectors exactly equal scores.
            scores = np.einsum(
                "qd,rd->qr",
                query_matrix,
                _to_matrix(batch["embedding"].take(rows), query_matrix.shape[1]),
            )
            top = np.argsort(-scores, kind="stable")[:, : k + 1]
            columns = [
                np.repeat(query_ids, top.shape[1]),
                ids[top],
                np.take_along_axis(scores, top, 1),
            ]
            yield pa.record_batch(
                [column.ravel() for column in columns], ["query_id", "vec_id", "score"]
            )

    candidates = select_valid_vectors(embeddings).mapInArrow(
        find_nearest, "query_id long, vec_id long, score double"
    )
    rank_expr = "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    ground_truth = (
        with_columns(candidates.where("query_id != vec_id"), {"place": rank_expr})
        .where(f"place <= {k}")
        .distinct()
    )
    joined = ground_truth.join(
        results.select("query_id", "vec_id", "rank"), ["query_id", "vec_id"], "left"
    )
    return aggregate_row(joined, {"recall": "avg(int(rank IS NOT NULL))"}).recall


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimensions))
    for row, embedding in zip(matrix, embeddings, strict=True):
        row[: len(embedding)] = embedding.values.to_numpy()[:dimensions]
    return matrix
