"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), as native column expressions.

A k-mer is a sequence of k consecutive tokens, by default words. It is a closed syncmer if its first or last s-mer has
the smallest hash of all its s-mers. Selection depends only on the k-mer itself, so a passage yields the same anchors
at any position, and an edit affects only the anchors that overlap it. About 2 in k - s + 1 k-mers are anchors, and
every passage of 2k - s - 1 tokens contains at least one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_repeat,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from courseshelf.llm.columns import bind_once
from courseshelf.operators.skew import salted_join, repartition_if_small

# Token patterns. Chinese and Japanese are written without spaces, so each of their characters counts as a word.
WORD_TOKEN_PATTERN = r"[^\s⺀-鿿]+|\S"
CHAR_TOKEN_PATTERN = r"(?s)."


@dataclass(frozen=True)
class SyncmerConfig:
    """Anchor selection parameters. Fingerprints are comparable only if built with the same configuration."""

    k: int = 6
    s: int = 2
    symbol: str = WORD_TOKEN_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("Closed syncmers need 0 < s < k")

    def anchors(self, text: Column) -> Column:
        """Return the text's anchors in order, each with its token ``position`` and the ``hash`` of its k-mer.

        A text too short to contain a syncmer gets one anchor covering all its tokens. A null or blank text gets none.
        """
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(self.symbol), 0)
        return bind_once(
            transform(tokens, lambda token: xxhash64(token)), self._anchors_of
        )

    def _anchors_of(self, token_hashes: Column) -> Column:
        def window_starts(length: int) -> Column:
            return sequence(lit(0), size(token_hashes) - length)

        def hash_window(start: Column, length: int) -> Column:
            return xxhash64(*(token_hashes[start + offset] for offset in range(length)))

        def make_anchor(position: Column, hash_value: Column) -> Column:
            return struct(position.alias("position"), hash_value.alias("hash"))

        def find_syncmers(smers: Column) -> Column:
            last = self.k - self.s
            return F.filter(
                window_starts(self.k),
                lambda i: least(smers[i], smers[i + last])
                == least(*(smers[i + j] for j in range(last + 1))),
            )

        positions = bind_once(
            transform(window_starts(self.s), lambda start: hash_window(start, self.s)),
            find_syncmers,
        )
        syncmers = when(
            size(token_hashes) >= self.k,
            transform(positions, lambda i: make_anchor(i, hash_window(i, self.k))),
        )
        fallback = array_repeat(
            make_anchor(lit(0), xxhash64(token_hashes)),
            least(size(token_hashes), lit(1)),
        )
        return bind_once(
            syncmers,
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )


def fingerprint(anchors: Column) -> Column:
    """Return the distinct anchor hashes in ascending order."""
    return sort_array(array_distinct(anchors["hash"]))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, an estimate of k-mer similarity, or 1 if both are empty."""
    total_size = size(left) + size(right)
    intersection_size = size(array_intersect(left, right))
    return when(total_size == 0, 1.0).otherwise(
        bind_once(intersection_size, lambda n: n / (total_size - n))
    )


def fingerprint_documents(
    docs: DataFrame, config: SyncmerConfig = SyncmerConfig(), text_col: str = "text"
) -> DataFrame:
    """Add the ``anchors`` and ``fingerprint`` of each full text. Needs no shuffle and keeps duplicate rows."""
    with_anchors = repartition_if_small(docs).withColumn(
        "anchors", config.anchors(col(text_col))
    )
    return with_anchors.withColumn("fingerprint", fingerprint(col("anchors")))


def align_document_pairs(pairs: DataFrame, fingerprinted_docs: DataFrame) -> DataFrame:
    """Locate the text shared by the documents of each ``(doc_id, other_id)`` pair.

    Returns one row per pair and ``shift`` (an anchor's position in the other document minus its position in this one),
    with the number of shared anchors and their ``first`` and ``last`` position in this document. Anchors repeated
    within a document are ambiguous and ignored, so the cost is linear in the pairs' anchors. The joins are salted to
    spread one document's pairs across tasks.
    """
    by_hash = fingerprinted_docs.select("doc_id", inline("anchors")).groupBy(
        "doc_id", "hash"
    )
    unique_anchors = by_hash.agg(
        F.min("position").alias("position"), F.max("position").alias("last")
    ).filter("position = last")
    other_anchors = unique_anchors.select(
        col("doc_id").alias("other_id"), "hash", col("position").alias("other_position")
    )
    pair_anchors = salted_join(
        pairs.select("doc_id", "other_id").distinct(),
        unique_anchors,
        ["doc_id"],
        spread_by="other_id",
    )
    matched = salted_join(
        pair_anchors, other_anchors, ["other_id", "hash"], spread_by="doc_id"
    )
    return matched.groupBy(
        "doc_id", "other_id", (col("other_position") - col("position")).alias("shift")
    ).agg(
        count("*").alias("n_anchors"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
