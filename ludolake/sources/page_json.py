"""Parse stored pages into typed records.

A page is a JSON object with ``count``, ``next`` and a list of ``results``. Well-formed pages take
the fast path: a single typed parse that skips unrequested fields. Only pages that may be malformed
are reparsed value by value, to classify the error and recover any readable data.

The fallback parse prefixes every JSON string with a marker, so any value can be read as text and
its type inferred from the first character. Neither parse depends on session configuration.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from ludolake.functions.pages import is_page
from ludolake.schemas import DOUBLE, LONG, RECORD, STRING, struct_of

# Records are ordered by file path, then by position in the page's results.
INPUT_ORDER = ("file_path", "pos")

CORRUPT_VERDICTS = ("invalid_json", "not_object", "not_list")

_STRING_MARKER = "s"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# The key is random so that page content cannot forge the end of its envelope.
_ENVELOPE_KEY = f"envelope_{secrets.token_hex(16)}"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def parse_pages(
    pages: DataFrame, fields: Sequence[str] = tuple(RECORD.names)
) -> DataFrame:
    """Replace ``body`` with ``verdict``, ``count``, ``next`` and ``results`` (only ``fields``).

    The verdict is ``ok``, ``no_results`` (the key is missing), one of :data:`CORRUPT_VERDICTS`, or
    ``ignored`` for a file that is not named like a page. Only ``ok`` pages have ``results``.
    Non-object elements become null, as do invalid fields: non-finite numbers, and arrays or objects
    where a string is expected. For duplicate keys, the last value is kept.
    """
    record_schema = struct_of(*(RECORD[name] for name in fields))
    schema = struct_of(count=LONG, next=STRING, results=ArrayType(record_schema))
    is_page_file = is_page(F.col("file_path"))
    body = F.when(is_page_file, F.col("body"))
    is_valid_sql = f"_typed.results IS NOT NULL AND ({_needs_reparse_sql('_typed', schema)}) IS NOT TRUE"
    is_valid = F.col("_sound")
    document = F.col("_document")

    parsed = _with_parsed_json(pages, "_typed", body, schema)
    parsed = parsed.withColumn("_sound", _pushdown_barrier(F.expr(is_valid_sql)))
    parsed = _with_parsed_json(
        parsed, "_document", _mark_strings(F.when(~is_valid, body)), STRING
    )
    reparsed = F.expr(_lenient_parse_sql("_document", schema))
    page = F.when(is_valid, F.col("_typed")).otherwise(reparsed)
    verdict = (
        F.when(~is_page_file, "ignored")
        .when(is_valid, "ok")
        .otherwise(_classify_document(document))
    )
    passthrough_cols = [name for name in pages.columns if name != "body"]
    classified = parsed.select(
        *passthrough_cols, verdict.alias("verdict"), page.alias("_page")
    )
    return classified.select(*passthrough_cols, "verdict", "_page.*")


def flatten_results(parsed: DataFrame, keep_pages: bool = False) -> DataFrame:
    """Explode pages into one row per record, with a zero-based ``pos`` and ``id`` as ``game_id``.

    With ``keep_pages``, every page yields at least one row, so a single pass provides both the
    records and the page verdicts. Rows without a record have a null ``pos``.
    """
    passthrough_cols = [
        name for name in parsed.columns if name not in ("count", "next", "results")
    ]
    exploded = parsed.select(
        *passthrough_cols, F.posexplode_outer("results").alias("pos", "record")
    )
    is_record = F.col("record").isNotNull()
    if not keep_pages:
        exploded = exploded.filter(is_record)
    pos = F.when(is_record, F.col("pos").cast("long")).alias("pos")
    return exploded.select(*passthrough_cols, pos, "record.*").withColumnRenamed(
        "id", "game_id"
    )


def read_records(
    pages: DataFrame, fields: Sequence[str] = tuple(RECORD.names)
) -> DataFrame:
    """Return the records of all readable pages, including duplicates. Corrupt pages are skipped."""
    return flatten_results(parse_pages(pages, fields))


def read_field_types(pages: DataFrame) -> DataFrame:
    """Return a ``fields`` array of keys and types for each record that :func:`read_records` reads.

    Each entry has a ``field`` and a ``json_type``: null, boolean, number, string, array or object.
    """

    def describe_field(entry: Column) -> Column:
        name = F.substr(entry["key"], F.lit(2)).alias("field")
        return F.struct(name, _json_type(entry["value"]).alias("json_type"))

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice("keys", index + 2, F.size("keys")), entry["key"]
        )

    results_key = f"{_STRING_MARKER}results"
    pages = pages.filter(is_page(F.col("file_path")))
    marked = _mark_strings(F.col("body"))
    documents = _with_parsed_json(
        pages, "body", marked, struct_of(**{results_key: ArrayType(STRING)})
    )
    entries = F.filter(F.map_entries("record"), is_last_occurrence)
    return (
        documents.withColumn("record", F.explode(F.col("body")[results_key]))
        .filter(F.col("record").startswith("{"))
        .withColumn("record", F.from_json("record", MapType(STRING, STRING)))
        .withColumn("keys", F.map_keys("record"))
        .select(
            *pages.drop("body").columns,
            F.transform(entries, describe_field).alias("fields"),
        )
    )


def _with_parsed_json(
    df: DataFrame, col_name: str, text: Column, data_type: DataType
) -> DataFrame:
    """Add ``text`` parsed as ``data_type``, or null unless it is exactly one such JSON value.

    The string type accepts any value and returns its JSON text.
    """
    # Spark stops parsing after the first value. Inside an envelope, trailing text is detectable:
    # it causes a syntax error, adds a second value, or displaces the closing sentinel.
    sentinel = f'{{"{_ENVELOPE_KEY}":1}}'
    values = f"{col_name}.{_ENVELOPE_KEY}"
    envelope = F.concat(F.lit(f'{{"{_ENVELOPE_KEY}":['), text, F.lit(f",{sentinel}]}}"))
    first, second = (f"get({values}, {index})" for index in (0, 1))
    if data_type == STRING:
        value = f"coalesce({first}, 'null')"
        has_sentinel = f"{second} = '{sentinel}'"
    else:
        fields = ", ".join(f"'{field}', {first}.{field}" for field in data_type.names)
        value = f"named_struct({fields})"
        has_sentinel = f"{second}.{_ENVELOPE_KEY} = 1"
        data_type = struct_of(*data_type, **{_ENVELOPE_KEY: LONG})
    is_valid = f"{col_name}.rejected IS NULL AND size({values}) = 2 AND {has_sentinel}"
    schema = struct_of(**{_ENVELOPE_KEY: ArrayType(data_type)}, rejected=STRING)
    parsed = df.withColumn(
        col_name, _pushdown_barrier(F.from_json(envelope, schema, _STRICT_JSON))
    )
    return parsed.withColumn(col_name, F.expr(f"CASE WHEN {is_valid} THEN {value} END"))


def _pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, which would evaluate it again."""
    return F.explode(F.array(value))


def _needs_reparse_sql(value: str, data_type: DataType) -> str:
    """Build a SQL predicate for whether the typed parse may have left invalid data in ``value``."""
    if isinstance(data_type, StructType):
        return " OR ".join(
            _needs_reparse_sql(f"{value}.{field.name}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"exists({value}, item -> {_needs_reparse_sql('item', data_type.elementType)})"
    if data_type == STRING:
        return f"startswith({value}, '{{') OR startswith({value}, '[')"
    return f"isnan({value} * 0)" if data_type == DOUBLE else "false"


def _lenient_parse_sql(text: str, data_type: DataType) -> str:
    """Build SQL that parses marked JSON ``text`` as ``data_type``, with null for invalid values."""
    if isinstance(data_type, StructType):
        names = [_STRING_MARKER + name for name in data_type.names]
        members = (
            f"from_json({text}, '{', '.join(f'{name} string' for name in names)}')"
        )
        fields = ", ".join(
            f"'{field.name}', {_lenient_parse_sql(f'member.{name}', field.dataType)}"
            for name, field in zip(names, data_type)
        )
        record = f"transform(array({members}), member -> named_struct({fields}))[0]"
        return f"CASE WHEN startswith({text}, '{{') THEN {record} END"
    if isinstance(data_type, ArrayType):
        items = f"from_json({text}, 'array<string>')"
        item = _lenient_parse_sql("item", data_type.elementType)
        return f"CASE WHEN startswith({text}, '[') THEN transform({items}, item -> {item}) END"
    scalar = f"regexp_replace({text}, '^{_STRING_MARKER}', '')"
    if data_type == STRING:
        return f"CASE WHEN left({text}, 1) NOT IN ('{{', '[') THEN {scalar} END"
    number = f"try_cast({scalar} AS DOUBLE)"
    if data_type == DOUBLE:
        return f"CASE WHEN NOT isnan({number} * 0) THEN {number} END"
    integer = f"CASE WHEN {number} % 1 = 0 THEN try_cast({scalar} AS DECIMAL(20)) END"
    return f"try_cast({integer} AS BIGINT)"


def _mark_strings(text: Column) -> Column:
    return F.regexp_replace(text, _JSON_STRING, f'"{_STRING_MARKER}$1')


def _json_type(marked: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(text) for pair in _TYPE_BY_FIRST_CHAR.items() for text in pair)
    )
    first_char = F.substring(marked, 1, 1)
    return F.when(marked.isNull(), "null").otherwise(
        F.coalesce(type_map[first_char], F.lit("number"))
    )


def _classify_document(document: Column) -> Column:
    key = f"{_STRING_MARKER}results"
    keys = F.map_keys(F.from_json(document, MapType(STRING, STRING)))
    return (
        F.when(document.isNull(), "invalid_json")
        .when(~document.startswith("{"), "not_object")
        .when(F.from_json(document, f"{key} string")[key].startswith("["), "ok")
        .when(F.array_contains(keys, key), "not_list")
        .otherwise("no_results")
    )
