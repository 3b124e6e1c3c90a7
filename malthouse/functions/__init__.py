"""Column expressions: built-in Spark functions only, so they stay inside codegen."""

from malthouse.functions.cleaning import coordinate, normalize_text, parse_decimal_comma, range_guard
from malthouse.functions.jsonkind import json_kind, json_text, parse_json_document

__all__ = [
    "coordinate",
    "json_kind",
    "json_text",
    "normalize_text",
    "parse_decimal_comma",
    "parse_json_document",
    "range_guard",
]
