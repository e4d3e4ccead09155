"""Readers, writers and file layouts."""

from cadenza.sources.files import (
    CORRUPT_COLUMN,
    read_csv_header,
    read_csv_schema,
    read_csv_untyped,
    read_delimited,
    read_json_lines,
    read_parquet,
    read_tagged_files,
    read_text_lines,
    split_parsed_rows,
    write_delimited,
    write_parquet,
)
from cadenza.sources.tables import read_table

__all__ = [
    "CORRUPT_COLUMN",
    "read_csv_header",
    "read_csv_schema",
    "read_csv_untyped",
    "read_delimited",
    "read_json_lines",
    "read_parquet",
    "read_table",
    "read_tagged_files",
    "read_text_lines",
    "split_parsed_rows",
    "write_delimited",
    "write_parquet",
]
