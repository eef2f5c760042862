"""Small-file I/O and scratch space on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
# Scratch folders created in the current thread's innermost ``scratch_scope``.
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Returns whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Returns whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Returns the sorted entry names in a small folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Returns ``path`` as a fully qualified URI that resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString().rstrip("/")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small UTF-8 file atomically by renaming a temporary file, so readers never see a partial write."""
    file_system, target = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        # Only FileContext supports rename with overwrite on every storage backend.
        overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(temp_path, target, overwrite)


def write_json_atomic(spark: SparkSession, path: str, content: object) -> None:
    """Serializes ``content`` as JSON and writes it with :func:`write_text_atomic`."""
    write_text_atomic(spark, path, json.dumps(content, indent=2) + "\n")


def read_text(spark: SparkSession, path: str) -> str:
    """Reads a small UTF-8 file. Raises ``ValueError`` if the content is corrupt."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise ValueError(f"{path} does not match its checksum") from error
        raise
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting, and gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not _LOCAL_MASTER.fullmatch(context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="climasift-")
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Creates an empty folder under the shared folder. It is deleted when its scope or the application exits."""
    folder = f"{get_shared_folder(spark)}/climasift-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    if (scope := _scoped_folders.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Deletes all scratch folders created in the ``with`` block, including checkpoints, on exit."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, hadoop_path in (
            _resolve_hadoop_path(spark, folder) for folder in created_folders
        ):
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materializes a large intermediate result as a Parquet table in the shared folder.

    Unlike a cache, it survives executor loss and does not need to be unpersisted. Later scans also
    benefit from column pruning.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoints an aggregate to the shared folder, truncating its lineage."""
    if _scoped_folders.get() is not None:
        return materialize(df, "checkpoint")
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
