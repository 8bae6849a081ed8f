"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Byte n-grams need no tokenizer or vocabulary cutoff, and a context has at most 256 continuations, so training has no
hot keys. The model is a table with one additive weight per n-gram: the log ratio of its last byte's probability to
the back-off estimate, plus its own log back-off weight as a context. A text's log probability is then the sum of the
weights of its n-grams across all orders, with unseen n-grams contributing zero. Scoring is therefore a join between
each document's n-gram counts and the partitioned model. The most frequent n-grams would skew that join, so they are
broadcast instead.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    exp,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    nullif,
    pmod,
    rint,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from courseshelf.llm.byte_grams import (
    BEGIN,
    END,
    FILTER_BITS,
    MAX_ORDER,
    BroadcastModel,
    count_grams,
    weigh_grams,
)
from courseshelf.llm.columns import to_utf8_bytes
from courseshelf.llm.groups import document_key
from courseshelf.llm.workers import map_batches, limit_arrow_batch_size
from courseshelf.operators.skew import lookup_join, salted_join, repartition_if_small
from courseshelf.scratch import stage, stage_and_clean_up

ORDER = 5
# Every byte except the BEGIN marker can be predicted.
ALPHABET_SIZE = 255
# Weights are stored as fixed-point integers at this scale, so sums do not depend on summation order.
UNITS_PER_NAT = 2**24
# Maximum number of n-grams to broadcast (16 bytes each), and the minimum frequency for an n-gram to be broadcast.
MAX_REPLICATED, MIN_REPLICATED_USES = 2**20, 8


def _pad_texts(docs: DataFrame, order: int, *columns: Column) -> DataFrame:
    padded = concat(
        lit(bytes([BEGIN] * order)), to_utf8_bytes("text"), lit(bytes([END]))
    )
    return docs.select(
        *columns, xxhash64("lang").alias("language"), padded.alias("padded")
    )


def _ngram_suffix(gram: Column, length: int) -> Column:
    return gram % 256**length + 256**length


def _compute_adjusted_counts(trusted: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's raw frequency (``uses``) and Kneser-Ney adjusted ``count``.

    The adjusted count is the raw frequency at the highest order, and the number of distinct preceding bytes otherwise.
    """
    padded_df = _pad_texts(trusted, order)
    partial_counts = map_batches(
        padded_df,
        partial(count_grams, order=order),
        "language long, gram long, uses long",
    )
    gram = col("gram")
    top_order_df = (
        partial_counts.filter(gram % 256 != BEGIN)
        .groupBy("language", "gram")
        .agg(F.sum("uses").alias("uses"))
    )

    def build_suffix(length: int) -> Column:
        prev_byte = shiftright(gram, 8 * length) % 256
        return struct(
            lit(length).alias("order"),
            _ngram_suffix(gram, length).alias("gram"),
            prev_byte.alias("before"),
        )

    suffixes = top_order_df.select(
        "language", "uses", inline(array(*map(build_suffix, range(1, order + 1))))
    )
    grouped = suffixes.groupBy("language", "order", "gram")
    adjusted_count = when(col("order") == order, F.sum("uses")).otherwise(
        count_distinct("before")
    )
    with limit_arrow_batch_size(trusted.sparkSession):
        return stage(
            grouped.agg(F.sum("uses").alias("uses"), adjusted_count.alias("count"))
        )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate discounts for counts 1, 2 and 3+ per language and order, using half the count if data is too sparse."""
    n = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    ratio = try_divide(n[1], n[1] + 2 * n[2])

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * ratio * try_divide(n[count + 1], n[count])
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    return counts.groupBy("language", "order").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )


def _interpolate_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's ``probability``, its suffix's probability (``lower``) and its context's ``backoff``."""
    context_window = Window.partitionBy("language", shiftright("gram", 8))
    discount = col("discounts")[least("count", lit(3)) - 1]
    total = F.sum("count").over(context_window)
    discounted_df = lookup_join(
        counts, _estimate_discounts(counts), ["language", "order"], "gram"
    ).withColumns(
        {
            "own": (col("count") - discount) / total,
            "backoff": F.sum(discount).over(context_window) / total,
        }
    )
    discounted_df = stage(discounted_df.drop("discounts", "count"))
    probability = col("own") + col("backoff") * col("lower")

    # Unigrams back off to the uniform distribution, which is included in the weight of the empty context.
    unigrams = discounted_df.filter("order = 1").withColumns(
        {"backoff": col("backoff") / ALPHABET_SIZE, "lower": lit(1.0)}
    )
    order_dfs = [unigrams.withColumn("probability", probability)]
    for n in range(2, order + 1):
        lower_order_df = order_dfs[-1].select(
            "language", col("gram").alias("suffix"), col("probability").alias("lower")
        )
        order_df = discounted_df.filter(col("order") == n).withColumn(
            "suffix", _ngram_suffix(col("gram"), n - 1)
        )
        joined_df = order_df.join(lower_order_df, ["language", "suffix"]).drop("suffix")
        order_dfs.append(stage(joined_df.withColumn("probability", probability)))
    return reduce(DataFrame.unionByName, order_dfs)


@dataclass(frozen=True)
class LanguageModel:
    """A trained byte n-gram model.

    ``weights`` holds each n-gram's ``key``, ``weight`` and ``uses``, and can be saved and loaded like any table.
    """

    weights: DataFrame
    order: int = ORDER

    @classmethod
    def train(cls, trusted: DataFrame, order: int = ORDER) -> "LanguageModel":
        """Train one model per ``lang``, including null, on the full ``text`` of ``trusted``. Duplicates are counted."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be between 1 and {MAX_ORDER}")
        return cls(stage_and_clean_up(lambda: cls._weights(trusted, order)), order)

    @staticmethod
    def _weights(trusted: DataFrame, order: int) -> DataFrame:
        ngrams = _interpolate_probabilities(
            _compute_adjusted_counts(trusted, order), order
        )
        gram = col("gram")
        log_backoff = log("backoff")
        # The empty n-gram also matches at the start of a text, where nothing is predicted. The END weight offsets this.
        gain = (
            log(col("probability") / col("lower"))
            - when(gram == 256 + END, 2).otherwise(1) * log_backoff
        )
        gains_df = ngrams.select("language", "gram", "uses", gain.alias("gain"))
        backoffs_df = ngrams.select(
            "language",
            shiftright(gram, 8).alias("gram"),
            "uses",
            log_backoff.alias("backoff"),
        )
        combined_df = gains_df.unionByName(backoffs_df, allowMissingColumns=True)
        weight = coalesce(F.max("gain"), lit(0.0)) + coalesce(
            F.max("backoff"), lit(0.0)
        )
        return combined_df.groupBy(gram.bitwiseXOR(col("language")).alias("key")).agg(
            rint(weight * UNITS_PER_NAT).cast("long").alias("weight"),
            F.sum("uses").alias("uses"),
        )

    def _replica(self, max_replicated: int) -> tuple[BroadcastModel, DataFrame]:
        """Split the weights into a size-bounded broadcast model and a DataFrame of the remaining rare n-grams.

        The frequency cutoff is chosen from a 64-bin histogram.
        """
        histogram = sorted(
            self.weights.groupBy(F.length(F.bin("uses")) - 1).count().collect(),
            reverse=True,
        )
        cumulative_counts = accumulate(count for _, count in histogram)
        cutoffs = [
            2 ** (power + 1)
            for (power, _), total in zip(histogram, cumulative_counts)
            if total > max_replicated
        ]
        is_common = col("uses") >= max([MIN_REPLICATED_USES, *cutoffs])
        common_table = (
            self.weights.filter(is_common)
            .select("key", "weight")
            .toArrow()
            .sort_by("key")
        )
        rare_df = self.weights.filter(~is_common).select("key", "weight")

        slots = rare_df.select(pmod("key", lit(FILTER_BITS)).alias("slot"))
        by_word = slots.groupBy(expr("slot DIV 64 AS word"))
        bitmap_words = by_word.agg(
            expr("bit_or(1L << int(slot % 64)) AS bits")
        ).toArrow()
        bitmap = np.zeros(FILTER_BITS // 64 + 1, np.int64)
        bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        return (
            BroadcastModel(
                common_table["key"].to_numpy(),
                common_table["weight"].to_numpy(),
                bitmap,
            ),
            rare_df,
        )

    def perplexities(
        self, docs: DataFrame, max_replicated: int = MAX_REPLICATED
    ) -> DataFrame:
        """Return ``key``, ``doc_id``, ``lang`` and the per-byte ``perplexity`` for each row of ``docs``.

        The END marker is also predicted, so null and empty texts have a perplexity. Perplexity is null for languages
        with no training data. ``max_replicated`` affects only the query plan, not the result.
        """
        common_model, rare_df = self._replica(max_replicated)
        model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(common_model))
        order = self.order
        document = struct(
            document_key("text", "lang").alias("key"), "doc_id", "lang"
        ).alias("document")
        padded_df = _pad_texts(repartition_if_small(docs), order, document)
        long_fields = (
            StructField(name, LongType())
            for name in ("key", "uses", "settled", "symbols")
        )
        schema = StructType([padded_df.schema["document"], *long_fields]).toNullable()
        scored_df = map_batches(
            padded_df,
            lambda batches: weigh_grams(
                batches, order, BroadcastModel(*model_broadcast.value)
            ),
            schema,
        )
        with limit_arrow_batch_size(docs.sparkSession):
            staged_df = stage(scored_df)

        counts = staged_df.filter("uses > 0").select("document.key.*", "key", "uses")
        rare_by_doc = salted_join(counts, rare_df, ["key"], "variant").groupBy(
            "doc", "variant"
        )
        rare_sums = rare_by_doc.agg(F.sum(col("uses") * col("weight")).alias("joined"))
        doc_totals = (
            staged_df.filter("uses = 0")
            .groupBy("document")
            .agg(
                F.sum("settled").alias("settled"),
                F.sum("symbols").alias("symbols"),
                F.count("*").alias("copies"),
            )
        )
        joined_df = doc_totals.select("*", "document.key.*").join(
            rare_sums, ["doc", "variant"], "left"
        )
        log_probability = (
            nullif(col("settled") + coalesce("joined", lit(0)), lit(0)) / UNITS_PER_NAT
        )
        exploded_df = joined_df.withColumn("copy", explode(sequence(lit(1), "copies")))
        return exploded_df.select(
            "document.*", exp(-log_probability / col("symbols")).alias("perplexity")
        )
