"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tidewater.functions.columns import (
    ipv4_number, packed_time, packed_time_valid, url_host, word_tokens, doc_terms_expr,
    upper_op, integer_text, unit_interval_hash,
)

__all__ = ["ipv4_number", "packed_time", "packed_time_valid", "url_host", "word_tokens",
           "doc_terms_expr", "upper_op", "integer_text", "unit_interval_hash"]
