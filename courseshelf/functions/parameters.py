"""Parsing and normalization of raw browse request parameters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    lit,
    regexp_extract,
    when,
)

# The option that disables a facet filter, and the pagination defaults.
ALL = "All"
FIRST_PAGE = 1
DEFAULT_PAGE_SIZE = 20
MAX_PAGING_VALUE = 2**31 - 1

# Matches a signed decimal integer after optional Unicode whitespace. Behaves the same in Python and Java.
LEADING_INTEGER_PATTERN = r"\A[\t-\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]*([+-]?[0-9]+)"


def normalize_facet_value(value: Column) -> Column:
    """Normalize a facet value to a filter option. Null and empty strings are not selectable and map to ``All``."""
    return when(value != "", value).otherwise(ALL)


def facet_options(value: Column) -> Column:
    """Return the distinct filter options that match this facet value: ``All`` and the normalized value."""
    return array_distinct(array(lit(ALL), normalize_facet_value(value)))


def parse_paging_param(text: Column, default: int) -> Column:
    """Parse the leading integer of ``text``. Return ``default`` if it is missing or 0, and null if out of range."""
    number = coalesce(
        regexp_extract(text, LEADING_INTEGER_PATTERN, 1).try_cast("double"), lit(0.0)
    )
    return when(number == 0, default).when(
        number.between(1, MAX_PAGING_VALUE), number.try_cast("int")
    )


def page_count(item_count: Column, limit: Column | int = DEFAULT_PAGE_SIZE) -> Column:
    """Return the number of pages needed for ``item_count`` results."""
    return ceil(item_count / limit)
