"""Helpers for corrupting Parquet files so tests can verify which data a job skips."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq


def corrupt_row_groups(
    path: Path,
    station_filter: Callable[[int], bool] = lambda station: True,
    n_intact_columns: int = 0,
) -> None:
    """Corrupt the row groups of matching stations, preserving file size, timestamps and footer."""
    content = bytearray(path.read_bytes())
    original_stat = path.stat()
    for row_group in pq.read_metadata(path).to_dict()["row_groups"]:
        if station_filter(row_group["columns"][0]["statistics"]["min"]):
            for column in row_group["columns"][n_intact_columns:]:
                offset = column["dictionary_page_offset"] or column["data_page_offset"]
                content[offset : offset + 16] = b"\xff" * 16
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
