"""Readers with declared schemas."""

from tidewater.sources.tables import SCHEMAS, read_table
from tidewater.sources.files import read_delimited, read_json_lines, read_text

__all__ = ["SCHEMAS", "read_table", "read_delimited", "read_json_lines", "read_text"]
