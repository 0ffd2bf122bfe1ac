"""Strict type checks and conversions for JSON values stored as variants.

Variants preserve distinctions that ``from_json`` loses: a missing key is SQL null while a JSON null
is a value, and ``"7"``, ``7`` and ``7.0`` have three different types. The checks never return null.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgemart.functions.text import UNKNOWN_AUTHOR

_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
# The sentinel is random so that no document can end with it, accidentally or deliberately.
_END_SENTINEL = uuid.uuid4().hex

# Strict JSON, without the parser's default limits on strings, numbers and nesting.
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OPTIONS |= dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
# Variants are built recursively, so cap the nesting depth to avoid a stack overflow.
_VARIANT_OPTIONS = _OPTIONS | {"maxNestingDepth": "2000"}


def parse_document(text: Column) -> Column:
    """Parse a JSON string once, for use with ``cast_document``.

    Spark stops after the first value and ignores trailing content. Wrapping the text in an array
    that ends with a sentinel makes trailing content detectable.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    return F.from_json(wrapped, "array<variant>", _VARIANT_OPTIONS)


def cast_document(document: Column, schema: str) -> Column:
    """Cast a parsed document to ``schema``; null unless it is one complete, compatible value."""
    is_complete = as_text(F.get(document, 1)) == _END_SENTINEL
    return F.when(is_complete, F.get(document, 0).try_cast(schema))


def read_oversized(
    text: Column, schema: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse a document too large or deeply nested for a variant, skipping keys not in ``schema``.

    Return ``extract`` applied to the parsed content, or null unless the text is a single complete
    value whose objects and arrays match the schema. The text is parsed twice, because only a
    complete value is valid both as the sole element of an array and as an object member.
    """

    def parse_wrapped(prefix: str, suffix: str, wrapper_schema: str) -> Column:
        wrapped = F.concat(
            F.lit(prefix), text, F.lit(f'{suffix},"end":"{_END_SENTINEL}"}}')
        )
        return F.from_json(
            wrapped, wrapper_schema, _OPTIONS | {"columnNameOfCorruptRecord": "error"}
        )

    parsed = parse_wrapped(
        '{"content":[', "]", f"content array<{schema}>, error string"
    )
    is_member = parse_wrapped('{"skipped":', "", "end string")["end"] == _END_SENTINEL

    def is_complete(result: Column) -> Column:
        is_single_value = (F.size(result["content"]) == 1) & F.get(
            result["content"], 0
        ).isNotNull()
        return result["error"].isNull() & is_single_value & is_member

    valid_results = F.filter(F.array(parsed), is_complete)
    return F.get(
        F.transform(valid_results, lambda result: extract(result["content"][0])), 0
    )


def is_missing_or_null(value: Column) -> Column:
    """Check whether the key is missing or its value is JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_text(value: Column) -> Column:
    return F.schema_of_variant(value).eqNullSafe("STRING")


def is_long(value: Column) -> Column:
    """Check whether the value is an integer literal that fits in 64 bits."""
    return F.schema_of_variant(value).eqNullSafe("BIGINT")


def is_int(value: Column) -> Column:
    """Check whether the value is an integer literal that fits in 32 bits."""
    return is_long(value) & value.try_cast("int").isNotNull()


def as_text(value: Column) -> Column:
    return value.try_cast("string")


def as_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a UTC offset; return null for anything else."""
    return F.regexp_extract(as_text(value), _TIME, 0).try_cast("timestamp")


def author_or_unknown(name: Column) -> Column:
    """Return the author name, or a placeholder if the key is missing. A JSON null stays null."""
    return F.when(name.isNull(), UNKNOWN_AUTHOR).otherwise(as_text(name))
