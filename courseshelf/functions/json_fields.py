"""Helpers for reading schemaless JSON as VARIANT, which distinguishes a missing key from an explicit null."""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

# JSON path of a parsed document's top-level value.
ROOT_PATH = "$[0]"
# Randomized so that input cannot close the wrapper array early and spoof the sentinel.
_END_SENTINEL = secrets.token_hex(16)
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key, as JSON parsers do. By default Spark rejects the whole document.

    Spark reads this config at execution time, so it must remain set. An explicit session value is not overridden.
    """
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def parse_json_document(text: Column) -> Column:
    """Parse text containing exactly one JSON value, accessible at ``ROOT_PATH``. Return null for any other input.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an array
    whose second element must be the end sentinel.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    validated = F.filter(
        array(wrapped),
        lambda value: try_variant_get(value, "$[1]", "string") == _END_SENTINEL,
    )
    return get(validated, 0)


def has_json_path(record: Column, path: str) -> Column:
    """Return whether ``path`` exists, even if its value is JSON null."""
    return try_variant_get(record, path, "variant").isNotNull()


def is_json_null(record: Column, path: str) -> Column:
    """Return whether ``path`` exists and is JSON null."""
    return is_variant_null(try_variant_get(record, path, "variant"))


def is_object(value: Column) -> Column:
    """Return whether ``value`` is a JSON object."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def get_json_string(record: Column, path: str, default: str) -> Column:
    """Return the string at ``path``, or ``default`` if the key is missing. An explicit JSON null stays null."""
    return coalesce(
        try_variant_get(record, path, "string"),
        when(~has_json_path(record, path), default),
    )


def first_or_default(
    record: Column, array_path: str, field: str | None, default: str
) -> Column:
    """Return an array's first element, or that element's ``field``, falling back to ``default`` if it is missing."""
    return get_json_string(
        record, f"{array_path}[0].{field}" if field else f"{array_path}[0]", default
    )


def get_json_integer(record: Column, path: str) -> Column:
    """Return the JSON integer at ``path``, or null for fractional numbers, numeric strings and other types."""
    value = try_variant_get(record, path, "variant")
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_type(value: Column) -> Column:
    """Return the JSON type name of ``value``: string, number, boolean, array, object or null."""
    return (
        when(is_variant_null(value), "null")
        .when(is_object(value), "object")
        .when(try_variant_get(value, "$", "array<struct<>>").isNotNull(), "array")
        .when(schema_of_variant(value) == "STRING", "string")
        .when(schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )
