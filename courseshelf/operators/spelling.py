"""Spelling suggestions from the title vocabulary, using symmetric deletes to avoid an all-pairs comparison.

Two words are within two edits only if deleting up to two letters from each yields a common variant, and the same holds
for their prefixes. Words are therefore joined on deletion variants, then verified by edit distance on the full words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    greatest,
    left,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    substring,
    when,
)

from courseshelf.operators.skew import lookup_join, salted_join, repartition_if_small
from courseshelf.operators.title_search import match_titles
from courseshelf.scratch import stage

WORD_PATTERN = r"[\p{L}\p{M}]+"
NON_PLAIN_CHAR_PATTERN = r"[^\p{L}\p{M} ]"
MAX_EDIT_DISTANCE = 2
# Join keys are built from a prefix of this length, which bounds the number of keys per word without missing matches.
KEY_PREFIX_LENGTH = 12


def _explode_words(text_col: str) -> Column:
    return explode(
        array_distinct(regexp_extract_all(lower(text_col), lit(WORD_PATTERN), 0))
    ).alias("word")


def build_title_vocabulary(catalog: DataFrame) -> DataFrame:
    """Return each lowercased title ``word`` with the number of entries that contain it as ``entry_count``."""
    words = repartition_if_small(catalog.select("title")).select(
        _explode_words("title")
    )
    return words.groupBy("word").agg(count("*").alias("entry_count"))


def _with_deletion_variants(words: DataFrame) -> DataFrame:
    """Explode each word's prefix into its deletion variants, in the column ``rest``.

    ``first`` and ``second`` are the deleted positions. A position past the end of the prefix deletes nothing.
    """
    prefix = col("head")
    first = col("first")
    second = col("second")
    past_end = F.length(prefix) + 1
    with_positions = (
        words.withColumn("head", substring("word", 1, KEY_PREFIX_LENGTH))
        .withColumn("first", explode(sequence(lit(1), past_end)))
        .withColumn(
            "second", explode(sequence(first + 1, greatest(first + 1, past_end)))
        )
    )
    parts = (
        left(prefix, first - 1),
        substr(prefix, first + 1, second - first - 1),
        substr(prefix, second + 1),
    )
    return with_positions.withColumn("rest", concat(*parts)).drop("head")


def find_nearest_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the ``suggestion``, ``edits`` and ``entry_count`` for each ``word`` within two edits of the vocabulary.

    Candidates are ranked by fewest edits, then most entries, then lexicographic order. An edit inserts, deletes
    or replaces a code point.
    """
    query_variants = stage(
        _with_deletion_variants(words.select("word").distinct())
        .select("word", "rest")
        .distinct()
    )
    vocab_variants = lookup_join(
        _with_deletion_variants(vocabulary),
        query_variants.select("rest").distinct(),
        ["rest"],
        spread_by="word",
    )

    # Short words that differ only in the deleted letters are equally distant via that variant, so only the top-ranked
    # one can be chosen. Pruning the others leaves at most 66 short words per variant, however common the variant is.
    length = F.length("word")
    grouped = vocab_variants.groupBy(
        "rest",
        "first",
        "second",
        length,
        when(length + MAX_EDIT_DISTANCE > KEY_PREFIX_LENGTH, col("word")),
    )
    sort_key = struct(
        (-col("entry_count")).alias("rarity"),
        col("word").alias("suggestion"),
        "entry_count",
    )
    candidates = grouped.agg(F.min(sort_key).alias("best")).select("rest", "best.*")

    pairs = salted_join(query_variants, candidates, ["rest"], spread_by="word")
    matches = pairs.withColumn(
        "edits", levenshtein("word", "suggestion", MAX_EDIT_DISTANCE)
    ).filter("edits >= 0")
    best = matches.groupBy("word").agg(
        F.min(struct("edits", "rarity", "suggestion", "entry_count")).alias("best")
    )
    return best.select("word", "best.suggestion", "best.edits", "best.entry_count")


def suggest_corrections(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suggest a correction for each out-of-vocabulary ``word`` in each plain ``search_text`` with no results.

    A search is plain if it has only letters, marks and spaces. Words with no ``find_nearest_words`` match get nulls.
    """
    vocabulary = stage(build_title_vocabulary(catalog))
    plain_searches = (
        searches.select("search_text")
        .filter(~col("search_text").rlike(NON_PLAIN_CHAR_PATTERN))
        .distinct()
    )
    words = plain_searches.select("search_text", _explode_words("search_text"))
    with_counts = salted_join(
        words, vocabulary, ["word"], spread_by="search_text", how="left"
    )
    unknown_words = stage(
        with_counts.filter("entry_count IS NULL").select("search_text", "word")
    )

    # An unknown word can still match as a substring of a longer one, so these searches have to be run.
    matched_searches = (
        match_titles(unknown_words, catalog.select("id", "title"))
        .select("search_text")
        .distinct()
    )
    misspelled = stage(unknown_words.join(matched_searches, "search_text", "left_anti"))
    corrected = lookup_join(
        misspelled,
        find_nearest_words(misspelled, vocabulary),
        ["word"],
        "search_text",
        "left",
    )
    return corrected.select("search_text", "word", "suggestion", "edits", "entry_count")
