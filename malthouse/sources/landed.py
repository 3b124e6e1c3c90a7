"""Landed bronze files (one row per file, its text in `content`) parsed as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from malthouse.functions.jsonkind import keep_last_duplicate_key

# A parser stops after the first JSON value. This one is put behind the text, so
# whatever else follows that value makes the whole invalid.
_END = "end of text"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _bounded(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f', ["{_END}"]]'))


def json_elements(text: Column | str) -> Column:
    """The elements of a text that is one JSON array, as variants; NULL for any other text.

    Each element is a variant of its own, so only a single record, not the whole
    array, has to stay within a variant's size limit.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(_bounded(c), "array<array<variant>>", _STRICT)
    ended = (F.size(parsed) == 2) & (F.try_variant_get(F.get(F.get(parsed, 1), 0), "$", "string") == _END)
    return F.when(ended, F.get(parsed, 0))


def parse_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Add `elements` (the records of a JSON array, else NULL) and `doc_kind` (NULL if invalid).

    A repeated key inside an object keeps its last value. Each text is parsed by
    the task that reads it, so texts are never shuffled.
    """
    keep_last_duplicate_key(files.sparkSession)
    return files.withColumn("elements", json_elements(content)).withColumn("doc_kind", document_kind(F.col(content), F.col("elements")))


# The JSON type of a valid text that is not an array, by its first character after white space.
_FIRST_CHAR_KINDS = {"{": "object", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}


def document_kind(text: Column, elements: Column) -> Column:
    """The JSON type of a whole text (NULL when it is not one valid JSON value)."""
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    kind = F.lit("number")
    for ch, name in _FIRST_CHAR_KINDS.items():
        kind = F.when(first == ch, name).otherwise(kind)
    valid = F.try_variant_get(F.try_parse_json(_bounded(text)), "$[1][0]", "string") == _END
    return F.when(elements.isNotNull(), "array").when(valid & (first != "["), kind)


def explode_elements(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element: the kept columns, record_index (0-based) and the element `e`."""
    return parsed.select(*keep, F.posexplode("elements").alias("record_index", "e")).withColumn(
        "record_index", F.col("record_index").cast("int")
    )
