"""Sources and sinks: stored relations, raw text lines, ingest parsers and text output."""

from tessera.sources.ingest import (
    Ingested,
    parse_codes,
    parse_employees,
    parse_matrix,
    parse_movies,
    parse_products,
    parse_ratings,
    parse_trips,
    parse_delimited,
    parse_videos,
    read_delimited,
    read_matrix,
)
from tessera.sources.lines import assign_relations, read_lines, read_relations
from tessera.sources.sinks import LAYOUTS, read_text_lines, render, write_text
from tessera.sources.tables import read_table, table_path

__all__ = [
    "Ingested",
    "LAYOUTS",
    "assign_relations",
    "parse_codes",
    "parse_employees",
    "parse_matrix",
    "parse_movies",
    "parse_products",
    "parse_ratings",
    "parse_trips",
    "parse_delimited",
    "parse_videos",
    "read_delimited",
    "read_matrix",
    "read_lines",
    "read_relations",
    "read_table",
    "read_text_lines",
    "render",
    "table_path",
    "write_text",
]
