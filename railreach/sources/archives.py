"""Zip extraction on executors, since Spark cannot read zip archives natively."""

from __future__ import annotations

import zipfile
from collections.abc import Iterator, Sequence
from typing import IO

import pyarrow as pa

CHUNK_SCHEMA = "feed string, file string, block long, number long, content binary"


def member_chunks(
    file_names: Sequence[str], chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield line-aligned chunks of each archive's first member ending with each of `file_names`."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                archive = zipfile.ZipFile(pa.BufferReader(content.as_buffer()))
            except zipfile.BadZipFile as error:
                raise ValueError(f"{path} is not a zip archive") from error
            for name in file_names:
                members = [
                    member
                    for member in archive.infolist()
                    if member.filename.endswith(name)
                ]
                if members:
                    with archive.open(members[0]) as stream:
                        yield from _chunks(path, name, stream, chunk_bytes)


def _chunks(
    feed: str, file: str, text: IO[bytes], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield line-aligned chunks, always at least one so an empty file is not seen as missing."""
    chunk_index = 0
    while (content := text.read(size) + text.readline()) or chunk_index == 0:
        row = {
            "feed": feed,
            "file": file,
            "block": 0,
            "number": chunk_index,
            "content": content,
        }
        yield pa.RecordBatch.from_pylist([row])
        chunk_index += 1
