"""Column functions for validating, querying and updating JSON strings.

Raw tables preserve the original payload bytes, so documents are edited as strings wherever possible.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_size,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    get_json_object,
    json_object_keys,
    json_tuple,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    split,
    struct,
    substring_index,
    trim,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_OBJECT_START_PATTERN = r"^[ \t\r\n]*\{"
# Matches a string literal, a bracket or comma, or a run of any other characters.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],]|[^"{}\[\],]++'
_SENTINEL_CHAR = "\x01"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, with no unquoted NaN or Infinity and no duplicate keys."""
    checksum = try_variant_get(
        try_parse_json(_wrap_with_checksum(text)), "$[1]", "long"
    )
    return (
        text.isNotNull()
        & text.rlike(_OBJECT_START_PATTERN)
        & checksum.eqNullSafe(xxhash64(text))
    )


def rejection_reason(text: Column) -> Column:
    """Return the reason the text fails ``is_json_object``, or null if it passes.

    Reasons are checked in this order: ``empty``, ``malformed``, ``not_object``, ``repeated_key``.
    """
    # Unlike the variant parser, from_json accepts duplicate keys, which distinguishes them from malformed JSON.
    checksum = get(
        from_json(_wrap_with_checksum(text), "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    return (
        when(is_json_object(text), lit(None))
        .when(text.isNull() | (trim(text) == ""), "empty")
        .when(~checksum.eqNullSafe(xxhash64(text).cast("string")), "malformed")
        .when(~text.rlike(_OBJECT_START_PATTERN), "not_object")
        .otherwise("repeated_key")
    )


def is_json_object_fast(document: Column, known_field: Column) -> Column:
    """Run a cheaper ``is_json_object`` check on documents that were already validated at ingestion.

    ``known_field`` is a value extracted from the document. Only rows where it is null are parsed again.
    """
    return when(known_field.isNotNull() & document.startswith('{"'), True).otherwise(
        is_json_object(document)
    )


def extract_json_text(document: Column | str, path: str) -> Column:
    """Extract the value at a dotted, case-sensitive path: JSON text for non-strings, null if missing or null."""
    return get_json_object(document, f"$.{path}")


def extract_json_fields(document: Column | str, *keys: str) -> Column:
    """Extract several top-level keys in one pass, like ``extract_json_text``, into columns named after the keys."""
    return json_tuple(document, *keys).alias(*keys)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = map_from_arrays(lit(list(type_names)), lit(list(type_names.values())))
    return when(
        value.isNotNull(), coalesce(try_element_at(type_map, spark_type), lit("number"))
    )


def key_count(document: Column | str) -> Column:
    """Count the top-level keys of a JSON object, including those with null values."""
    return array_size(json_object_keys(document))


def may_contain_words(document: Column, *words: str) -> Column:
    """Check for any of the words, or an escape sequence that could encode one. Much cheaper than parsing."""
    return array_contains(
        array(*(document.contains(word) for word in (*words, "\\"))), True
    )


def has_key(document: Column, key: str) -> Column:
    """Check whether a JSON object has the top-level key, even if its value is null."""
    key_exists = when(
        may_contain_words(document, f'"{key}"'),
        array_contains(json_object_keys(document), key),
    )
    return coalesce(key_exists, lit(False))


def set_json_field(document: Column, key: str, json_value: Column) -> Column:
    """Set ``key`` to the JSON text ``json_value``, preserving the object's other fields verbatim."""
    without_key = when(
        has_key(document, key), _drop_json_field(document, key)
    ).otherwise(document)
    # Keys are always quoted, so an object with no quote character is empty.
    comma = when(without_key.contains('"'), ", ").otherwise("")
    without_closing_brace = regexp_replace(without_key, r"\}[ \t\r\n]*\z", "")
    return concat(without_closing_brace, comma, lit(f'"{key}": '), json_value, lit("}"))


def to_single_line(document: Column) -> Column:
    """Replace line breaks with spaces. This is safe for valid JSON, where they can only occur between tokens."""
    return replace(replace(document, lit("\n"), lit(" ")), lit("\r"), lit(" "))


def _drop_json_field(document: Column, key: str) -> Column:
    """Remove ``key`` by splitting the object on its top-level commas and rejoining the remaining fields."""

    def mark_commas(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        marked_token = when((depth == 0) & (token == ","), _SENTINEL_CHAR).otherwise(
            token
        )
        return struct(
            depth.alias("depth"), concat(acc.text, marked_token).alias("text")
        )

    tokens = regexp_extract_all(
        regexp_extract(document, r"(?s)\{(.*)\}", 1), lit(_JSON_TOKEN_PATTERN), 0
    )
    marked = aggregate(
        tokens, struct(lit(0).alias("depth"), lit("").alias("text")), mark_commas
    ).text
    remaining = F.filter(
        split(marked, _SENTINEL_CHAR),
        lambda field: ~has_key(format_string("{%s}", field), key),
    )
    return format_string("{%s}", array_join(remaining, ","))


def _wrap_with_checksum(text: Column) -> Column:
    """Build ``[text, hash of text]``, whose second element is the hash only if the text is one complete JSON value.

    Spark's parsers stop after the first value and ignore trailing content. A fixed sentinel would not work,
    because the text itself could contain it.
    """
    return concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
