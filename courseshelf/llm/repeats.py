"""Remove long duplicate substrings from a corpus using suffix arrays and longest previous factors.

Building one suffix array over a corpus would shuffle many times its size. Instead, suffixes are partitioned by an
anchor that identical windows share (see ``segments``), in runs of about three eighths of a window, and each anchor's
suffixes are sorted independently. The result is the same as with one global suffix array:

1. Identical segments are deduplicated by digest, since all but the first are duplicates in their entirety.
2. An anchor with only one distinct segment cannot contain a repeat, so most segments' bytes are never shuffled.
3. The remaining segments are fetched and suffix-sorted. A longest previous factor of a window's length marks a later
   occurrence.
4. An anchor with too many segments for one task is split by re-segmenting with longer anchors.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    inline,
    lead,
    lit,
    rank,
    row_number,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from courseshelf.llm.columns import (
    SPANS_TYPE,
    bind_once,
    make_spans,
    merge_spans,
    unique_column_name,
    to_utf8_bytes,
)
from courseshelf.llm.groups import document_key, find_duplicate_groups
from courseshelf.llm.segments import SEGMENTS, cut_into_segments, match_segments
from courseshelf.llm.workers import map_batches, limit_arrow_batch_size
from courseshelf.operators.skew import get_target_partition_count, repartition_if_small
from courseshelf.scratch import persist_with_metrics, stage

MIN_REPEAT_BYTES = 400
SEGMENTS_PER_ANCHOR = 1024
# Each time a skewed anchor is split, the number of possible anchor positions in a window shrinks by this factor.
NARROWING = 18

_DOCUMENT = ["doc", "variant"]
_PLACE = [*_DOCUMENT, "start"]


def _deduplicate_segments(
    texts: DataFrame, length: int, anchor_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct segment, and the segments that are duplicated in full."""
    segments = map_batches(
        texts,
        partial(cut_into_segments, length=length, anchor_length=anchor_length),
        SEGMENTS,
    )
    # Segments already marked as duplicates within their batch only pass through, so key them by position to avoid skew.
    partition_key = when(col("is_later"), xxhash64(*_PLACE)).otherwise(
        col("digest_high")
    )
    digest_window = Window.partitionBy("digest_high", "digest_low").orderBy(*_PLACE)
    ranked = segments.withColumn("digest_high", partition_key).select(
        *_PLACE,
        "stop",
        "origin",
        "anchor",
        (col("has_copy") | lead("start").over(digest_window).isNotNull()).alias(
            "has_copy"
        ),
        (col("is_later") | (rank().over(digest_window) > 1)).alias("is_later"),
        (~col("is_later") & (row_number().over(digest_window) == 1)).alias("is_first"),
    )
    ranked = stage(ranked)
    return ranked.filter("is_first").select(
        *_PLACE, "stop", "origin", "anchor"
    ), ranked.filter("has_copy OR is_later")


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's ``data``. Lookups are grouped by text, so each text is shuffled once with no join fan-out."""
    join_keys = [*_DOCUMENT, "origin"]
    segment_list = collect_list(struct("start", "stop", "anchor", "group_size"))
    segments_by_text = segments.groupBy(join_keys).agg(segment_list.alias("wanted"))
    source_texts = texts.groupBy(*_DOCUMENT, col("start").alias("origin")).agg(
        F.max("data").alias("data")
    )

    def attach_bytes(segment: Column, data: Column) -> Column:
        start, stop = segment["start"], segment["stop"]
        return segment.withField(
            "data", substring(data, start - col("origin") + 1, stop - start)
        )

    segments_with_data = bind_once(
        col("data"),
        lambda data: transform("wanted", lambda segment: attach_bytes(segment, data)),
    )
    return source_texts.join(segments_by_text, join_keys).select(
        *_DOCUMENT, inline(segments_with_data)
    )


def _find_duplicate_segments(
    texts: DataFrame, length: int, segments_per_anchor: int
) -> Iterator[DataFrame]:
    n_positions = length - length // 4
    while True:
        distinct_segments, full_duplicates = _deduplicate_segments(
            texts, length, anchor_length=length - n_positions + 1
        )
        yield full_duplicates
        # Once the anchor spans the whole window, distinct segments can share it only through a hash collision.
        is_skewed = (col("group_size") > segments_per_anchor) & lit(n_positions > 1)
        # Staging the candidates releases the shuffle of all segments before the shuffle of the texts starts.
        candidates = _with_segment_bytes(
            stage(
                find_duplicate_groups(distinct_segments, "anchor", spread_by="variant")
            ),
            texts,
        )
        candidates, metrics = persist_with_metrics(
            candidates, keep=stage, crowded=count_if(is_skewed)
        )
        partitioned = candidates.filter(~is_skewed).repartition(
            get_target_partition_count(texts.sparkSession), "anchor"
        )
        by_anchor = partitioned.sortWithinPartitions("anchor", *_PLACE)
        yield map_batches(by_anchor, partial(match_segments, length=length), SEGMENTS)
        if not metrics["crowded"]:
            return
        texts = candidates.filter(is_skewed)
        n_positions = max(n_positions // NARROWING, 1)


def find_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    keep_first: bool = True,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Add ``repeats``: the maximal UTF-8 byte spans covered by ``length``-byte substrings that also occur elsewhere.

    The other occurrence may be in the same document, and may overlap. With ``keep_first``, only occurrences earlier by
    ``doc_id`` (nulls last) and offset count, so the first occurrence is kept. Rows with the same id and text are
    duplicates of each other, but tie for first. A null text, or one shorter than ``length``, has no spans.
    """
    if length < 1:
        raise ValueError("A repeat has at least one byte")
    keyed_docs = repartition_if_small(docs).select(
        document_key("text").alias("key"), to_utf8_bytes("text").alias("data")
    )
    texts = keyed_docs.filter(F.length("data") >= length).select(
        "key.*", lit(0).cast("long").alias("start"), "data"
    )
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    with limit_arrow_batch_size(docs.sparkSession):
        segment_dfs = _find_duplicate_segments(texts, length, segments_per_anchor)
        segments = reduce(
            DataFrame.union,
            (df.select(*_PLACE, "stop", "is_later") for df in segment_dfs),
        )
        if keep_first:
            segments = segments.filter("is_later")
        by_document = segments.groupBy(struct(*_DOCUMENT).alias(key_col))
        merged_spans = stage(
            by_document.agg(
                merge_spans(collect_list(struct("start", "stop"))).alias(spans_col)
            )
        )
    joined = docs.withColumn(key_col, document_key("text")).join(
        merged_spans.hint("shuffle_hash"), key_col, "left"
    )
    return joined.withColumn(
        "repeats", coalesce(spans_col, array().cast(SPANS_TYPE))
    ).drop(key_col, spans_col)


def remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``, which must be sorted."""
    starts = array_prepend(spans["stop"], lit(0))
    stops = array_append(spans["start"], F.length(data).cast("long"))
    slices = bind_once(
        data,
        lambda value: zip_with(
            starts, stops, lambda start, stop: substring(value, start + 1, stop - start)
        ),
    )
    return concat_ws("", slices.cast("array<string>")).cast("binary")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink byte spans so that they do not split a multi-byte UTF-8 character."""

    def align_offset(offset: Column, step: int) -> Column:
        positions = [offset + distance * step for distance in range(4)]
        continuation_flags = [
            substring(data, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))
            for pos in positions
        ]
        return coalesce(
            *(
                when(~is_continuation, pos)
                for is_continuation, pos in zip(continuation_flags, positions)
            )
        )

    starts = transform(spans["start"], lambda offset: align_offset(offset, 1))
    stops = transform(spans["stop"], lambda offset: align_offset(offset, -1))
    return F.filter(
        make_spans(starts, stops), lambda span: span["start"] < span["stop"]
    )


def remove_duplicate_substrings(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, **options
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document's ``text``, respecting character boundaries.

    Every row is kept, even if its text becomes empty, and a null text stays null.
    """
    with_repeats = find_repeats(
        docs.select(struct("*").alias("row"), "doc_id", "text"), length, **options
    )
    spans, row = col("repeats"), col("row")
    remaining_bytes = bind_once(
        row["text"].cast("binary"),
        lambda data: remove_spans(data, _align_to_char_boundaries(data, spans)),
    )
    text = when(size(spans) > 0, remaining_bytes.cast("string")).otherwise(row["text"])
    return with_repeats.select(row.withField("text", text).alias("row")).select("row.*")
