"""Strict JSON parsing with Spark's VARIANT type, which preserves each value's JSON type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from downrange.functions.text import map_literal

# Maps schema_of_variant type name prefixes to JSON types.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_json_strict(text: Column) -> Column:
    """Parse a string that is exactly one well-formed JSON value; return null otherwise.

    ``try_parse_json`` stops after the first value and would accept '[1] junk'. To reject trailing
    content, the input is wrapped as ``[text, checksum]`` and accepted only if the second parsed
    element equals the checksum.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )

    def verify_and_unwrap(parsed: Column) -> Column:
        is_valid = F.try_variant_get(parsed, "$[1]", "bigint") == checksum
        return F.when(is_valid, F.try_variant_get(parsed, "$[0]", "variant"))

    # Bind the result to a lambda argument so the text is parsed once, not once per reference.
    return F.transform(F.array(F.try_parse_json(wrapped)), verify_and_unwrap)[0]


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object."""
    type_name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return map_literal(_JSON_TYPES)[type_name]


def get_json_string(record: Column, key: str) -> Column:
    """Return an object's field if it is a JSON string, otherwise null."""
    return _get_field_of_type(record, key, "STRING").try_cast("string")


def get_json_field(record: Column, key: str, data_type: DataType) -> Column:
    """Return an object's field as ``data_type``, or null if it is missing or cannot be cast.

    Integral types require a JSON integer: neither "7" nor 7.5 is coerced to 7.
    """
    if isinstance(data_type, IntegralType):
        return _get_field_of_type(record, key, "BIGINT").try_cast(data_type)
    return F.try_variant_get(record, f"$.{key}", data_type.simpleString())


def _get_field_of_type(record: Column, key: str, type_name: str) -> Column:
    field = F.try_variant_get(record, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(field) == type_name, field)
