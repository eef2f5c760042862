"""Points prepared for the many passes that training takes."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, FloatType, StructField, StructType

from climasift.functions import kernels, sql
from climasift.functions.numeric import is_finite
from climasift.operators.cleaning import is_complete

# The most partial results that one task, or the application itself, has to merge.
FAN_IN = 256

_POINTS_PER_BLOCK = 5_000
_BYTES = StructType([StructField("bytes", BinaryType())])

BlockMapper = Callable[[np.ndarray], np.ndarray]
BlockReducer = Callable[[np.ndarray, np.ndarray], np.ndarray]
Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class PointLayout:
    """Where a row keeps its point: the names of the dimensions, and two expressions over the row."""

    names: tuple[str, ...]
    vector: str
    is_point: str

    @classmethod
    def of(cls, features: Sequence[str] | PointLayout) -> PointLayout:
        """One column per dimension. A row is a point if all of them are finite."""
        if isinstance(features, PointLayout):
            return features
        return cls(
            tuple(features), f"array({sql.names(features)})", is_complete(features)
        )

    @classmethod
    def array(cls, column: str, width: int) -> PointLayout:
        """One array column. A row is a point if it has exactly ``width`` elements, all finite."""
        vector = sql.quote(column)
        is_point = (
            f"size({vector}) = {width} AND forall({vector}, x -> {is_finite('x')})"
        )
        return cls(tuple(f"{column}_{i}" for i in range(width)), vector, is_point)


Features = Sequence[str] | PointLayout


class PointSet:
    """The points of a DataFrame, cached on the executors as dense blocks. Use it in a ``with`` statement.

    An expression with new centers would be compiled anew in every iteration, and grows with the
    number of centers times the width. A pass over blocks is a few matrix products instead, and
    can serve any number of models at once. The lineage stays intact, so the blocks of a lost
    executor are simply rebuilt.
    """

    def __init__(self, df: DataFrame, features: Features, fan_in: int = FAN_IN) -> None:
        self.layout = PointLayout.of(features)
        self.rows = df.where(self.layout.is_point)
        vectors = self.rows.selectExpr(f"{self.layout.vector} AS vector")
        # Stored floats stay floats until a task reads them, which halves the cache.
        is_narrow = vectors.schema[0].dataType.elementType == FloatType()
        if not is_narrow:
            vectors = vectors.selectExpr("CAST(vector AS array<double>)")
        self._stored_type = np.float32 if is_narrow else np.float64
        self._fan_in = fan_in
        self._blocks = vectors.mapInArrow(_make_block_packer(), _BYTES).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._partitions = self._blocks.rdd.getNumPartitions()

    def __enter__(self) -> PointSet:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def reduce(
        self, measure: BlockMapper, combine: BlockReducer = np.add
    ) -> np.ndarray | None:
        """One pass: applies ``measure`` to every block and combines the results; None without points.

        Each task emits a single result. On a large input these are merged in a tree of further
        stages, so no process receives more than ``fan_in`` of them on average.
        """
        stored_type = self._stored_type
        width = len(self.layout.names)

        def measure_stored(stored: pa.Buffer) -> np.ndarray:
            return measure(
                np.frombuffer(stored, stored_type)
                .reshape(width, -1)
                .astype(float, copy=False)
            )

        partials, count = (
            self._blocks.mapInArrow(
                _make_partition_reducer(measure_stored, combine), _BYTES
            ),
            self._partitions,
        )
        while count > self._fan_in:
            count = math.ceil(count / self._fan_in)
            partials = partials.repartition(count).mapInArrow(
                _make_partition_reducer(pickle.loads, combine), _BYTES
            )
        results = [pickle.loads(row.bytes) for row in partials.collect()]
        return reduce(combine, results) if results else None


def _make_block_packer() -> Callable[[Batches], Batches]:
    def pack(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _POINTS_PER_BLOCK):
                block = kernels.to_block(
                    batch.column(0).slice(start, _POINTS_PER_BLOCK)
                )
                yield pa.record_batch({"bytes": [block.tobytes()]})

    return pack


def _make_partition_reducer(
    read: Callable[[pa.Buffer], np.ndarray], combine: BlockReducer
) -> Callable[[Iterable[pa.RecordBatch]], Batches]:
    def fold(batches: Iterable[pa.RecordBatch]) -> Batches:
        results = (
            read(value.as_buffer()) for batch in batches for value in batch.column(0)
        )
        first = next(results, None)
        if first is not None:
            yield pa.record_batch(
                {"bytes": [pickle.dumps(reduce(combine, results, first))]}
            )

    return fold
