"""Batch regex search over titles, with an n-gram prefilter to avoid a cross join.

A search can only match a title that contains one of its required literals. Searches and titles are
therefore joined on byte n-grams, and the regex is evaluated only on the candidate pairs. A search with
no required literal uses the empty n-gram, which every title has, so there are no false negatives.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    contains,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    explode_outer,
    lit,
    octet_length,
    posexplode,
    regexp_like,
    sequence,
    struct,
    substring,
    when,
)

from courseshelf.functions.guarded_patterns import match_with_timeout
from courseshelf.functions.patterns import (
    fold_case,
    to_case_insensitive_pattern,
    is_safe_to_match,
    is_valid_pattern,
    required_literals,
    estimate_backtracking_cost,
)
from courseshelf.operators.skew import (
    LookupTable,
    lookup_join,
    get_target_partition_count,
    salted_join,
    repartition_if_small,
)
from courseshelf.scratch import persist_with_metrics, stage

log = logging.getLogger(__name__)

NGRAM_LENGTHS = [0, 1, 2, 4, 8]


def find_invalid_searches(requests: DataFrame) -> DataFrame:
    """Return each ``search_text`` that is not a valid regex, with its request count."""
    searches = requests.groupBy("search_text").agg(
        count_distinct("request_id").alias("request_count")
    )
    return searches.filter(
        col("search_text").isNotNull() & ~is_valid_pattern(col("search_text"))
    )


class SearchResults(NamedTuple):
    """The ``hits`` of the searches that completed, and the ``search_text`` of those that ``failed``."""

    hits: DataFrame
    failed: LookupTable | None

    def with_failures(self, requests: DataFrame, spread_by: str) -> DataFrame:
        """Add a ``has_failed`` flag to a DataFrame with a ``search_text`` column."""
        if self.failed is None:
            return requests.withColumn("has_failed", lit(False))
        return self.failed.join(requests, ["search_text"], spread_by, "left").fillna(
            {"has_failed": False}
        )


def run_searches(searches: DataFrame, entries: DataFrame) -> SearchResults:
    """Return one hit per distinct non-empty ``search_text`` and matching entry, with all of the entry's columns.

    ``entries`` needs a unique ``id`` and a ``title``. Invalid searches are logged and match nothing. Valid ones run
    in the JVM when guaranteed to finish quickly, and otherwise with a timeout. A timeout fails only that search.
    """
    pattern = col("search_text")
    is_match = col("is_match")
    jvm_match = when(
        is_safe_to_match(col("cost"), col("title")),
        regexp_like("title", to_case_insensitive_pattern(pattern)),
    )
    evaluated = _find_candidates(searches, entries).select(
        pattern, *entries.columns, jvm_match.alias("is_match")
    )
    possible_matches = evaluated.filter(~is_match.eqNullSafe(False))
    results, metrics = persist_with_metrics(
        possible_matches, keep=stage, open=count_if(is_match.isNull())
    )
    if metrics["open"]:
        unresolved = results.filter(is_match.isNull()).repartition(
            get_target_partition_count(entries.sparkSession), "id"
        )
        fallback_results = unresolved.withColumn(
            "is_match", match_with_timeout(col("title"), pattern)
        )
        fallback_results, metrics = persist_with_metrics(
            fallback_results, keep=stage, open=count_if(is_match.isNull())
        )
        results = results.union(fallback_results)
    hits = results.filter(is_match).drop("is_match")
    if not metrics["open"]:
        return SearchResults(hits, None)

    timed_out = (
        fallback_results.filter(is_match.isNull())
        .select(pattern, lit(True).alias("has_failed"))
        .distinct()
    )
    failed = LookupTable(timed_out, searches=count("*"), example=F.min(pattern))
    log.warning(
        "Gave up on %(searches)d searches that take too long, such as %(example)r",
        failed.metrics,
    )
    flagged_hits = SearchResults(hits, failed).with_failures(hits, spread_by="id")
    return SearchResults(
        flagged_hits.filter("NOT has_failed").drop("has_failed"), failed
    )


def match_titles(searches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return only the hits from ``run_searches``."""
    return run_searches(searches, entries).hits


def _find_candidates(searches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return distinct candidate pairs of a valid search and an entry, with the search's backtracking ``cost``.

    An entry is a candidate if its title contains the rarest n-gram of one of the search's required literals.
    """
    pattern = col("search_text")
    literals = explode_outer(
        when(is_valid_pattern(pattern), array_distinct(required_literals(pattern)))
    )
    literal_bytes = octet_length(fold_case(col("literal")))
    length = coalesce(*(when(literal_bytes >= n, n) for n in reversed(NGRAM_LENGTHS)))
    literals, metrics = persist_with_metrics(
        searches.select(pattern)
        .filter(pattern != "")
        .distinct()
        .withColumn("literal", literals)
        .withColumn("length", length),
        lengths=collect_set("length"),
        invalid=count_if(col("literal").isNull()),
        example=F.min(when(col("literal").isNull(), pattern)),
    )
    if metrics["invalid"]:
        log.warning(
            "Skipped %(invalid)d invalid search expressions, such as %(example)r",
            metrics,
        )

    titled_entries = repartition_if_small(entries.filter("title IS NOT NULL"))
    ngram_lengths = explode(lit(sorted(metrics["lengths"])).cast("array<int>"))
    title_ngrams = _explode_ngrams(titled_entries, "title", ngram_lengths)
    literal_ngrams = _explode_ngrams(literals, "literal", col("length"))
    ngram_counts = (
        lookup_join(
            title_ngrams, literal_ngrams.select("gram").distinct(), ["gram"], "id"
        )
        .groupBy("gram")
        .count()
    )
    with_counts = salted_join(
        literal_ngrams, ngram_counts, ["gram"], "search_text", "left"
    )
    # An n-gram found in no title has a null count and sorts first. Its literal cannot match, so it needs no probe.
    rarest = with_counts.groupBy(pattern, "literal").agg(
        F.min(struct("count", "gram")).alias("rarest")
    )
    probe_ngrams = (
        rarest.filter("rarest.count > 0")
        .groupBy(pattern)
        .agg(collect_set("rarest.gram").alias("grams"))
    )
    exploded = probe_ngrams.select("*", posexplode("grams").alias("place", "gram"))
    earlier_ngrams = F.slice("grams", 1, col("place")).alias("earlier")
    probes = LookupTable(
        exploded.select(
            pattern,
            "gram",
            earlier_ngrams,
            estimate_backtracking_cost(pattern).alias("cost"),
        )
    )
    if probes.is_small:
        # Deduplicate pairs without a shuffle by keeping only the first occurrence of the first matching n-gram.
        repartitioned = (
            entries.filter("title IS NOT NULL")
            .repartition(get_target_partition_count(entries.sparkSession), "id")
            .distinct()
        )
        pairs = probes.join(
            _explode_ngrams(repartitioned, "title", ngram_lengths, "folded", "start"),
            ["gram"],
            spread_by="id",
        )
        title_prefix = substring("folded", lit(1), col("start") + F.length("gram") - 2)
        is_duplicate = (col("start") > 1) & contains(title_prefix, col("gram"))
        return pairs.filter(~is_duplicate).filter(
            ~exists("earlier", lambda ngram: contains(col("folded"), ngram))
        )
    candidate_ids = probes.join(
        title_ngrams.select("id", "gram"), ["gram"], spread_by="id"
    )
    return candidate_ids.drop("gram", "earlier").distinct().join(titled_entries, "id")


def _explode_ngrams(
    df: DataFrame, column: str, length: Column, *extra_cols: str
) -> DataFrame:
    """Explode the case-folded ``column`` into one row per ``gram`` of ``length`` bytes, or a single row if it is 0."""
    folded = df.withColumn("folded", fold_case(col(column)).cast("binary")).withColumn(
        "length", length
    )
    last_start = when(col("length") == 0, 1).otherwise(
        F.length("folded") - col("length") + 1
    )
    exploded = folded.filter(last_start > 0).withColumn(
        "start", explode(sequence(lit(1), last_start))
    )
    return exploded.select(
        *df.columns,
        *extra_cols,
        substring("folded", col("start"), col("length")).alias("gram")
    )
