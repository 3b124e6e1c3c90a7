"""SQL fragments that restate the cleaning rules for DuckDB, used by the reference SQL of
each query (the constants named *_SQL next to the query functions).

The input tables are views named after them (brewery_snapshots, landed_files, ...).
"""

from __future__ import annotations

from malthouse.contract import COORDINATE_BOUNDS, RAW_FIELDS, SILVER_FIELDS, TEXT_FIELDS


def clean_text_sql(c: str) -> str:
    """Delete all but ASCII letters, digits and space, trim, lower-case."""
    return f"lower(trim(regexp_replace({c}, '[^a-zA-Z0-9 ]', '', 'g')))"


def parse_coordinate_sql(c: str) -> str:
    """Comma to dot, trim, 32-bit float (NULL if unparseable)."""
    return f"TRY_CAST(trim(replace({c}, ',', '.')) AS FLOAT)"


def clean_coordinate_sql(c: str, bound: float) -> str:
    """The silver coordinate: parsed, widened, and 0.0 outside [-bound, bound] or NaN."""
    f = parse_coordinate_sql(c)
    return f"(CASE WHEN isnan({f}) OR {f} < -{bound} OR {f} > {bound} THEN 0.0::DOUBLE ELSE CAST({f} AS DOUBLE) END)"


def clean_column_sql(name: str, source: str | None = None) -> str:
    c = source or name
    if name in COORDINATE_BOUNDS:
        return clean_coordinate_sql(c, COORDINATE_BOUNDS[name])
    if name in TEXT_FIELDS:
        return clean_text_sql(c)
    return c


CLEAN_SELECT_SQL = ", ".join(f"{clean_column_sql(f)} AS {f}" for f in SILVER_FIELDS)
CLEANED_ROWS_SQL = f"SELECT {CLEAN_SELECT_SQL} FROM brewery_snapshots"
SILVER_ROWS_SQL = f"SELECT DISTINCT * FROM ({CLEANED_ROWS_SQL})"
PAYLOAD_SQL = "{" + ", ".join(f"'{f}': {f}" for f in RAW_FIELDS) + "}"
STAMP_SQL = "(SELECT date_trunc('second', max(landed_at)) FROM brewery_snapshots)"
GOLD_ROWS_SQL = (
    f"SELECT brewery_type, country, state, city, CAST(count(*) AS INTEGER) AS breweries_count "
    f"FROM ({SILVER_ROWS_SQL}) GROUP BY ALL"
)
CURRENT_ROWS_SQL = (
    "SELECT " + ", ".join(f"{clean_column_sql(f, 'w.' + f)} AS {f}" for f in SILVER_FIELDS) + ", w.ingest_date AS as_of "
    "FROM (SELECT arg_max({" + ", ".join(f"'{f}': {f}" for f in RAW_FIELDS) + ", 'ingest_date': ingest_date}, "
    "(ingest_date, source_file, record_index)) AS w FROM brewery_snapshots WHERE id IS NOT NULL GROUP BY id)"
)

BRONZE_COLUMN_TYPES = [(f, "string") for f in RAW_FIELDS] + [
    ("ingest_date", "date"), ("source_file", "string"), ("record_index", "int"), ("landed_at", "timestamp")
]


def profile_sql(layer: str, source: str, columns: list[tuple[str, str]]) -> str:
    """Rows (layer, position, column_name, data_type, non_null) for the columns of a source."""
    counts = ", ".join(f"count({c}) AS c{i}" for i, (c, _) in enumerate(columns))
    positions = ", ".join(str(i + 1) for i in range(len(columns)))
    names = ", ".join(f"'{c}'" for c, _ in columns)
    types = ", ".join(f"'{t}'" for _, t in columns)
    values = ", ".join(f"c{i}" for i in range(len(columns)))
    return (
        f"SELECT '{layer}' AS layer, CAST(unnest([{positions}]) AS INTEGER) AS position, unnest([{names}]) AS column_name, "
        f"unnest([{types}]) AS data_type, CAST(unnest([{values}]) AS BIGINT) AS non_null FROM (SELECT {counts} FROM {source})"
    )


DAYS_SQL = (
    "SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT ingest_date AS d FROM brewery_snapshots "
    "WHERE ingest_date IS NOT NULL)"
)
PAYLOAD_DAYS_SQL = f"SELECT DISTINCT id, ingest_date AS d, {PAYLOAD_SQL} AS p FROM brewery_snapshots WHERE id IS NOT NULL"


def json_kind_sql(x: str) -> str:
    """The JSON type of a DuckDB JSON value: string, number, boolean, null, object, array."""
    t = f"json_type({x})"
    return (
        f"(CASE WHEN {t} IS NULL THEN NULL WHEN {t} = 'OBJECT' THEN 'object' WHEN {t} = 'ARRAY' THEN 'array' "
        f"WHEN {t} = 'VARCHAR' THEN 'string' WHEN {t} = 'BOOLEAN' THEN 'boolean' WHEN {t} = 'NULL' THEN 'null' "
        "ELSE 'number' END)"
    )


def is_json_array_sql(x: str) -> str:
    """True when a text is valid JSON whose top level is an array (never NULL)."""
    return f"coalesce(CASE WHEN json_valid({x}) THEN json_type({x}) = 'ARRAY' END, false)"


def json_array_len_sql(x: str) -> str:
    """Elements of a text that is a JSON array, else NULL."""
    return f"(CASE WHEN {is_json_array_sql(x)} THEN json_array_length({x}) END)"


def announced_total_sql(body: str) -> str:
    """`total` of a count response as BIGINT: an integral number or a base-10 numeric string."""
    t = f"json_type({body}, '$.total')"
    num = f"TRY_CAST(json_extract({body}, '$.total') AS DOUBLE)"
    s = f"trim(json_extract_string({body}, '$.total'))"
    return (
        f"(CASE WHEN NOT json_valid({body}) THEN NULL WHEN json_type({body}) <> 'OBJECT' THEN NULL "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN {num} = floor({num}) THEN CAST({num} AS BIGINT) END "
        f"WHEN {t} = 'VARCHAR' THEN CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END END)"
    )


ELEMENTS_SQL = (
    "SELECT file_name, feed, ingest_date, modified_at, unnest(els) AS e, "
    "CAST(unnest(generate_series(0, len(els) - 1)) AS INTEGER) AS record_index "
    "FROM (SELECT *, json_extract(content, '$[*]') AS els FROM landed_files "
    f"WHERE {is_json_array_sql('content')})"
)

def last_value_sql(e: str, key: str) -> str:
    """The JSON value of an object key; when the key repeats, its last value. NULL if absent."""
    return f"(list_filter(list_zip(json_keys({e}), json_extract({e}, '$.*')), lambda kv: kv[1] = {key})[-1][2])"


_FIELD_VALUE = last_value_sql("el.e", "r.field")
FIELD_CHECKS_SQL = (
    "SELECT el.file_name, el.feed, el.ingest_date, el.record_index, el.e, r.field, r.position, r.json_type, r.nullable, "
    f"{_FIELD_VALUE} AS v, {json_kind_sql(_FIELD_VALUE)} AS vk "
    f"FROM ({ELEMENTS_SQL}) el, field_rules r WHERE json_type(el.e) = 'OBJECT'"
)

FINDINGS_SQL = f"""
SELECT file_name, feed, ingest_date, record_index, field, rule, json_type AS expected,
  CASE rule WHEN 'missing_key' THEN NULL WHEN 'null_value' THEN 'null' ELSE vk END AS actual
FROM (
  SELECT *, CASE WHEN vk IS NULL THEN 'missing_key' WHEN vk = 'null' AND NOT nullable THEN 'null_value'
    WHEN vk <> json_type AND vk <> 'null' THEN 'wrong_type' END AS rule
  FROM ({FIELD_CHECKS_SQL})
) WHERE rule IS NOT NULL
UNION ALL
SELECT file_name, feed, ingest_date, record_index, NULL, 'not_an_object', 'object', {json_kind_sql('e')}
FROM ({ELEMENTS_SQL}) WHERE json_type(e) <> 'OBJECT'
UNION ALL
SELECT file_name, feed, ingest_date, NULL, NULL, 'malformed_file', NULL,
  CASE WHEN json_valid(content) THEN {json_kind_sql('content')} END
FROM landed_files WHERE NOT {is_json_array_sql('content')}
"""

LATEST_TOTALS_SQL = f"""
SELECT feed, run_date AS ingest_date, arg_max(total, (requested_at, run_id)) AS expected
FROM (SELECT *, {announced_total_sql('meta_body')} AS total FROM fetch_runs WHERE status = 200)
WHERE total IS NOT NULL GROUP BY feed, run_date
"""
