"""Helpers for writing small synthetic tables as landing files for the ingestion jobs."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Sequence
from pathlib import Path


def to_csv_text(columns: Sequence[str], rows: list[dict], **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_archive(path: Path, members: dict[str, str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
