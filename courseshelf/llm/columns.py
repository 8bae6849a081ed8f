"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def to_utf8_bytes(name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark would re-evaluate it for every element, and even copy a plain binary column each time.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def make_spans(starts: Column, stops: Column) -> Column:
    """Zip two arrays into a ``SPANS_TYPE`` array of half-open ``[start, stop)`` intervals."""
    return zip_with(
        starts,
        stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent ``spans`` into sorted, disjoint spans."""

    # With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
    def merge_sorted(starts: Column, stops: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: coalesce(stop < get(starts, i + 1), lit(True))
        )
        return make_spans(merged_starts, merged_stops)

    endpoints = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["stop"]).alias("stops"),
    )
    return bind_once(
        endpoints,
        lambda sorted_endpoints: merge_sorted(
            sorted_endpoints["starts"], sorted_endpoints["stops"]
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
