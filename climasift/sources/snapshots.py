"""A Parquet table with atomic partition overwrites.

Spark cannot safely overwrite files that the same job reads. Each commit therefore writes its
partitions to a new folder, then writes a small manifest with the location of every partition.
Readers see the previous snapshot until that manifest exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from climasift import storage
from climasift.frames import with_columns
from climasift.session import default_settings, listing_settings
from climasift.sources.journal import Journal, Record

_PART = "part"


class SnapshotTable:
    """A snapshot of the table at ``path``, loaded at construction and updated by this instance's commits.

    Concurrent writers are not supported. If ``schema`` is given, a table that does not exist yet reads as empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self._schema = schema
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, f"{path}/_versions")
        self._version, self._state = self._journal.latest() or (
            -1,
            {"parts": {}, "note": {}},
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._version >= 0

    @property
    def version(self) -> int:
        """The zero-based version of the latest commit, or -1 if there is none."""
        return self._version

    @property
    def parts(self) -> set[str]:
        """The names of the non-empty partitions."""
        return set(self._state["parts"])

    @property
    def note(self) -> Record:
        """The user metadata stored with the latest commit."""
        return self._state["note"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Reads the given partitions, or all partitions by default."""
        schema = (
            StructType.fromJson(self._state["schema"]) if self.exists else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"No table has been committed at {self._path}")
        folders = [
            folder
            for name, folder in self._state["parts"].items()
            if partitions is None or name in partitions
        ]
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        with default_settings(self._spark, listing_settings(self._spark)):
            return reader.parquet(*(f"{self._path}/{folder}" for folder in folders))

    def replace(
        self,
        df: DataFrame,
        partition_expr: str = "'all'",
        emptied: Collection[str] = ("all",),
        note: Record | None = None,
    ) -> None:
        """Overwrites the partitions present in ``df`` and drops those in ``emptied`` that receive no rows.

        ``partition_expr`` computes each row's partition name, which must consist of letters, digits and dashes.
        By default the table has a single partition and is fully overwritten.
        """
        folder = f"data-{self._version + 1:06d}-{uuid.uuid4().hex[:8]}"
        with_columns(df, {_PART: partition_expr}).write.partitionBy(_PART).parquet(
            f"{self._path}/{folder}"
        )
        written = {
            name.removeprefix(f"{_PART}="): f"{folder}/{name}"
            for name in self._part_folders(folder)
        }
        retained = {
            name: location
            for name, location in self._state["parts"].items()
            if name not in emptied
        }
        state = {
            "schema": df.schema.jsonValue(),
            "parts": retained | written,
            "note": note or {},
        }
        self._journal.write(self._version + 1, state)
        self._version, self._state = self._version + 1, state

    def superseded_folders(self) -> list[str]:
        """Lists folders unreferenced by this snapshot, for a retention job to delete once readers have finished.

        Excludes folders from writes that may still be in progress.
        """
        referenced = set(self._state["parts"].values())
        data_folders = [
            name
            for name in storage.list_names(self._spark, self._path)
            if name.startswith("data-")
        ]
        eligible_folders = [
            name for name in data_folders if int(name.split("-")[1]) <= self._version
        ]
        partition_folders = [
            f"{parent}/{name}"
            for parent in eligible_folders
            for name in self._part_folders(parent)
        ]
        return [
            f"{self._path}/{folder}"
            for folder in partition_folders
            if folder not in referenced
        ]

    def _part_folders(self, folder: str) -> list[str]:
        return [
            name
            for name in storage.list_names(self._spark, f"{self._path}/{folder}")
            if name.startswith(_PART)
        ]
