"""Executor-side file access for what Spark's readers lack: listing, single-line reads and arbitrary file names."""

from __future__ import annotations

import codecs
import io
import re
import string
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst)$"
_BLOCK_BYTES = 2**21


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolves a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), string.punctuation)
    )


def walk(file_system: FileSystem, folder: str) -> Iterator[list[FileInfo]]:
    """Lists files recursively, yielding one list per folder."""
    pending = [folder]
    while pending:
        entries = file_system.get_file_info(
            FileSelector(pending.pop(), allow_not_found=True)
        )
        pending += [entry.path for entry in entries if entry.type == FileType.Directory]
        yield [entry for entry in entries if entry.is_file]


def first_line(file_system: FileSystem, path: str) -> tuple[bool, bytes | None]:
    """Returns whether a file starts with a byte order mark (BOM), and its first non-blank line at any offset."""
    with io.BufferedReader(file_system.open_input_stream(path)) as file:
        has_bom = file.peek().startswith(codecs.BOM_UTF8)
        file.read(len(codecs.BOM_UTF8) * has_bom)
        # Latin-1 preserves the raw bytes, while universal newline mode handles LF, CRLF and CR.
        lines = (line.rstrip("\n") for line in io.TextIOWrapper(file, "latin-1"))
        return has_bom, next(
            (line.encode("latin-1") for line in lines if line.strip(" \t")), None
        )


def read_lines(
    file_system: FileSystem, path: str, start: int, end: int
) -> Iterator[pa.Array]:
    """Yields batches of lines that start in the byte range ``[start, end)``, stripping line feeds and the file's BOM.

    Compressed files can only be read from offset 0.
    """
    with io.BufferedReader(
        file_system.open_input_file(path)
        if start
        else file_system.open_input_stream(path)
    ) as file:
        offset = start
        if start:
            file.seek(start - 1)
            offset += len(file.readline()) - 1
        while offset < end and (block := file.read(min(_BLOCK_BYTES, end - offset))):
            if not block.endswith(b"\n"):
                block += file.readline()
            lines = (
                block if offset else block.removeprefix(codecs.BOM_UTF8)
            ).removesuffix(b"\n")
            offset += len(block)
            yield pc.split_pattern(pa.array([lines]), "\n").flatten()
