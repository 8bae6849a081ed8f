"""Filter documents by perplexity under a model trained on trusted text, using per-language quantile thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    left,
    length,
    lit,
    log,
    posexplode,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
)

from courseshelf.llm.columns import text_or_empty, unique_column_name
from courseshelf.llm.groups import document_key
from courseshelf.llm.language_model import ORDER, LanguageModel
from courseshelf.operators.skew import LookupTable, lookup_join, repartition_if_small
from courseshelf.scratch import stage, stage_and_clean_up

# Log perplexities are rounded to this many bins per nat, so exact quantiles need only a small, mergeable histogram.
BINS_PER_NAT = 1000


@dataclass(frozen=True)
class PerplexityCutoff:
    """Perplexity quantiles over each language's distinct trusted texts. A document above both is rejected.

    ``trusted_quantile`` applies to their in-sample perplexities. ``held_out_quantile`` applies to their two-fold
    cross-validated perplexities, and protects languages with little trusted text, where the model overfits. Only
    trusted documents contribute, so no amount of low-quality data can shift a threshold.
    """

    trusted_quantile: float = 0.995
    held_out_quantile: float = 0.98


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``lang`` and ``text``, adding a ``digest`` of both. Only texts that share a digest are grouped."""
    texts = docs.withColumn("text", text_or_empty("text")).withColumn(
        "digest", xxhash64("text", "lang")
    )
    with_counts = lookup_join(
        texts,
        texts.groupBy("digest").count().filter("count > 1"),
        ["digest"],
        "doc_id",
        "left",
    )
    deduplicated = (
        with_counts.filter("count > 1")
        .groupBy("digest", "lang", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return (
        with_counts.filter("count IS NULL")
        .drop("count")
        .unionByName(stage(deduplicated))
    )


def _compute_held_out_perplexity(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``language`` and two-fold cross-validated ``perplexity`` of distinct ``texts``.

    Each language is split at the midpoint of its digest range, so neither fold is empty. If a language has only one
    text, that text is split in half.
    """
    texts = texts.withColumns(
        {"language": xxhash64("lang"), "place": shiftright("digest", 2)}
    )
    digest_ranges = texts.groupBy("language").agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    )
    text = col("text")
    is_only_text = col("low") == col("high")
    midpoint = shiftright(length(text), 1)
    parts = when(
        is_only_text, array(left(text, midpoint), substr(text, midpoint + 1))
    ).otherwise(array(text))
    exploded = lookup_join(texts, digest_ranges, ["language"], "digest").select(
        "*", posexplode(parts).alias("number", "piece")
    )
    is_upper_fold = (col("number") == 1) | (2 * col("place") > col("low") + col("high"))

    def assign_fold(fold: Column) -> DataFrame:
        lang = struct("language", fold.alias("half"))
        return exploded.select("doc_id", lang.alias("lang"), col("piece").alias("text"))

    scored = LanguageModel.train(assign_fold(is_upper_fold), order).perplexities(
        assign_fold(~is_upper_fold)
    )
    return scored.select("lang.language", "perplexity")


def _compute_perplexity_thresholds(
    in_sample: DataFrame, held_out: DataFrame, cutoff: PerplexityCutoff
) -> DataFrame:
    """Compute ``max_perplexity`` per ``language`` from the in-sample and held-out perplexities of trusted texts."""

    def compute_quantile(scored: DataFrame, level: float) -> DataFrame:
        binned = scored.withColumn("bin", ceil(log("perplexity") * BINS_PER_NAT))
        return binned.groupBy("language").agg(
            expr(f"percentile_disc({level}) WITHIN GROUP (ORDER BY bin) AS bin")
        )

    quantiles = compute_quantile(in_sample, cutoff.trusted_quantile).unionByName(
        compute_quantile(held_out, cutoff.held_out_quantile)
    )
    return quantiles.groupBy("language").agg(
        exp(F.max("bin") / BINS_PER_NAT).alias("max_perplexity")
    )


def _classify_documents(
    docs: DataFrame, trusted_ids: DataFrame, cutoff: PerplexityCutoff, order: int
) -> DataFrame:
    trusted_lookup = LookupTable(trusted_ids.select("doc_id").dropna().distinct())
    texts = docs.select("doc_id", "lang", "text")
    training_texts = _deduplicate_texts(
        trusted_lookup.join(repartition_if_small(texts), ["doc_id"], "text")
    )
    held_out = stage_and_clean_up(
        lambda: _compute_held_out_perplexity(training_texts, order)
    )
    scored = stage_and_clean_up(
        lambda: LanguageModel.train(training_texts, order).perplexities(texts)
    )
    scored = scored.withColumn("language", xxhash64("lang"))
    in_sample = (
        trusted_lookup.join(scored, ["doc_id"], "key")
        .select("language", "key.variant", "perplexity")
        .distinct()
    )
    with_thresholds = lookup_join(
        scored,
        _compute_perplexity_thresholds(in_sample, held_out, cutoff),
        ["language"],
        "key",
        "left",
    )
    is_kept = coalesce(col("perplexity") <= col("max_perplexity"), lit(True))
    return with_thresholds.select(
        "key", "doc_id", "lang", "perplexity", "max_perplexity", is_kept.alias("keep")
    )


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    cutoff: PerplexityCutoff = PerplexityCutoff(),
    order: int = ORDER,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, the language's ``max_perplexity`` and ``keep`` for each row.

    The model is trained on the distinct texts of all documents whose ``doc_id`` is in ``trusted_ids``. A null language
    is treated as a separate language. A language without trusted text cannot be scored: its documents are kept, with
    null perplexity and threshold. A null text is scored as an empty string, and documents with equal perplexities, such
    as duplicate rows, get the same classification.
    """
    return _classify_documents(docs, trusted_ids, cutoff, order).drop("key")


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    cutoff: PerplexityCutoff = PerplexityCutoff(),
    order: int = ORDER,
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, unmodified."""
    key_col = unique_column_name(docs, "key")
    rejected_keys = (
        _classify_documents(docs, trusted_ids, cutoff, order)
        .filter("NOT keep")
        .select(col("key").alias(key_col))
    )
    keyed_docs = docs.withColumn(key_col, document_key("text", "lang"))
    return keyed_docs.join(
        rejected_keys.hint("shuffle_hash"), key_col, "left_anti"
    ).drop(key_col)
