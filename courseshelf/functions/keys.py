"""Deterministic content-based keys that stay stable across task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
)

ID_HEX_LENGTH = 24


def _serialize_key_parts(parts: tuple[Column | str, ...]) -> Column:
    columns = (col(part) if isinstance(part, str) else part for part in parts)
    return to_json(struct(*(column.alias(f"p{i}") for i, column in enumerate(columns))))


def digest(*parts: Column | str) -> Column:
    """Hash wide values into a 128-bit join or grouping key. Null hashes differently from any non-null value."""
    return unhex(md5(_serialize_key_parts(parts)))


def build_entry_id(*parts: Column | str) -> Column:
    """Build a catalog id of 24 lowercase hex digits, the format that detail requests accept."""
    return substring(sha2(_serialize_key_parts(parts), 256), 1, ID_HEX_LENGTH)


def canonical_id(requested: Column) -> Column:
    """Normalize a requested id to lowercase. Return null if it is not exactly 24 hex digits."""
    is_well_formed = requested.rlike(rf"\A[0-9a-fA-F]{{{ID_HEX_LENGTH}}}\z")
    return when(is_well_formed, translate(requested, "ABCDEF", "abcdef"))
