"""The record contract checks over landed files, and file-level counts.

Findings have the columns (file_name, record_index, field, rule, expected, actual):
- malformed_file: the text is not valid JSON or not a JSON array (record_index and field NULL);
- not_an_object: an element that is not an object;
- missing_key: a contract key absent from an object;
- null_value: a JSON null in a field that does not allow it;
- wrong_type: a value of another JSON type than the contract's.
All rules of a record are evaluated in one projection; extra keys and empty
strings pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from malthouse.contract import FieldRule
from malthouse.functions.jsonkind import field_path, json_kind, json_text


def field_value(e: Column, field: str) -> Column:
    """The variant value of an object key; NULL when the key is absent."""
    return F.try_variant_get(e, field_path(field), "variant")


def _finding(index: Column, field, rule: str, expected, actual) -> Column:
    return F.struct(
        index.cast("int").alias("record_index"),
        (F.lit(field) if not isinstance(field, Column) else field).cast("string").alias("field"),
        F.lit(rule).alias("rule"),
        (F.lit(expected) if not isinstance(expected, Column) else expected).cast("string").alias("expected"),
        (F.lit(actual) if not isinstance(actual, Column) else actual).cast("string").alias("actual"),
    )


def element_findings(e: Column, index: Column, contract: Sequence[FieldRule]) -> Column:
    """All findings of one array element, as an array of finding structs (empty when it passes)."""
    kind = json_kind(e)
    checks = []
    for rule in contract:
        v = field_value(e, rule.field)
        vk = json_kind(v)
        check = F.when(v.isNull(), _finding(index, rule.field, "missing_key", rule.json_type, None))
        if not rule.nullable:
            check = check.when(vk == "null", _finding(index, rule.field, "null_value", rule.json_type, "null"))
        check = check.when(
            (vk != F.lit(rule.json_type)) & (vk != "null"), _finding(index, rule.field, "wrong_type", rule.json_type, vk)
        )
        checks.append(check)
    object_findings = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array()
    not_object = F.array(_finding(index, F.lit(None), "not_an_object", "object", kind))
    return F.when(kind == "object", object_findings).otherwise(not_object)


def element_rows(parsed: DataFrame, contract: Sequence[FieldRule], keep: Sequence[str]) -> DataFrame:
    """One row per array element (one row for a malformed or empty file): the kept columns,
    the file's n_records (0 unless a JSON array) and `findings`, that element's findings.

    Elements are exploded first, so the checks run in an ordinary projection
    that Spark compiles and in which repeated subexpressions are computed once.
    """
    # Per-file values are computed before the explode; an expression selected next
    # to a generator would be evaluated once per element instead of once per file.
    per_file = parsed.select(*keep, "doc_kind", "elements").withColumn(
        "n_records", F.coalesce(F.array_size("elements"), F.lit(0)).cast("bigint")
    )
    rows = per_file.select(
        *keep, "doc_kind", "n_records", F.posexplode_outer("elements").alias("record_index", "e")
    )
    malformed = F.array(_finding(F.lit(None), F.lit(None), "malformed_file", None, F.col("doc_kind")))
    empty = F.array().cast(
        "array<struct<record_index:int,field:string,rule:string,expected:string,actual:string>>"
    )
    per_element = element_findings(F.col("e"), F.col("record_index"), contract)
    findings = (
        F.when(F.col("doc_kind") != "array", malformed)
        .when(F.col("doc_kind").isNull(), malformed)
        .when(F.col("e").isNull() & F.col("record_index").isNull(), empty)
        .otherwise(per_element)
    )
    return rows.select(*keep, "n_records", findings.alias("findings"))


def findings_of(parsed: DataFrame, contract: Sequence[FieldRule], keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """One row per finding: the kept columns and (record_index, field, rule, expected, actual)."""
    return element_rows(parsed, contract, keep).select(*keep, F.inline("findings"))


def file_results(parsed: DataFrame, contract: Sequence[FieldRule], keep: Sequence[str]) -> DataFrame:
    """One row per file: the kept columns, n_records (0 unless a JSON array) and all its findings.

    A file's elements are produced in one task, so partial aggregation reduces
    them to one row per file before any shuffle.
    """
    return element_rows(parsed, contract, keep).groupBy(*keep).agg(
        F.max("n_records").alias("n_records"), F.flatten(F.collect_list("findings")).alias("findings")
    )


def findings_rows(results: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """One row per finding of file_results."""
    return results.select(*keep, F.inline("findings"))


def record_checks(elements: DataFrame, contract: Sequence[FieldRule]) -> DataFrame:
    """Per element (columns e, record_index): passed, and the sorted distinct rules it breaks."""
    findings = element_findings(F.col("e"), F.col("record_index"), contract)
    rules = F.array_sort(F.array_distinct(F.transform(findings, lambda f: f["rule"])))
    return elements.withColumn("reasons", rules).withColumn("passed", F.size("reasons") == 0)


def missing_keys(elements: DataFrame, contract: Sequence[FieldRule]) -> DataFrame:
    """One row per object element and contract key absent from it."""
    absent = F.array(*[F.when(field_value(F.col("e"), r.field).isNull(), F.lit(r.field)) for r in contract])
    return elements.where(json_kind(F.col("e")) == "object").select(
        "file_name", "record_index", F.explode(F.filter(absent, lambda x: x.isNotNull())).alias("field")
    )


# Kinds a field value can have in raw_type_profile; an empty string is its own kind.
VALUE_KINDS = ("absent", "null", "string", "empty_string", "number", "boolean", "object", "array")


def value_kind(v: Column) -> Column:
    """absent, null, string, empty_string, number, boolean, object or array."""
    kind = json_kind(v)
    empty = (kind == "string") & (F.try_variant_get(v, "$", "string") == "")
    return F.when(v.isNull(), "absent").when(empty, "empty_string").otherwise(kind)


def raw_type_profile(elements: DataFrame, contract: Sequence[FieldRule]) -> DataFrame:
    """Per ingest_date, contract field and observed kind: how many object records carry it."""
    kinds = F.array(
        *[F.struct(F.lit(r.field).alias("field"), value_kind(field_value(F.col("e"), r.field)).alias("kind")) for r in contract]
    )
    return (
        elements.where(json_kind(F.col("e")) == "object")
        .select("ingest_date", F.inline(kinds))
        .groupBy("ingest_date", "field", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def extra_keys(elements: DataFrame, contract: Sequence[FieldRule]) -> DataFrame:
    """Per ingest_date and key outside the contract: records carrying it and the first file by name."""
    known = F.array(*[F.lit(r.field) for r in contract])
    keys = F.map_keys(F.try_variant_get(F.col("e"), "$", "map<string,variant>"))
    return (
        elements.where(json_kind(F.col("e")) == "object")
        .select("ingest_date", "file_name", F.explode(F.array_except(keys, known)).alias("key_name"))
        .groupBy("ingest_date", "key_name")
        .agg(F.count(F.lit(1)).alias("n_records"), F.min("file_name").alias("first_file"))
    )


def record_fields(e: Column, contract: Sequence[FieldRule]) -> list[Column]:
    """The contract fields of an object element as text columns: strings as is, null or
    absent as NULL, other values as compact JSON."""
    return [json_text(field_value(e, r.field)).alias(r.field) for r in contract]
