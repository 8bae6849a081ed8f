"""Detect licences by the digest of their canonical text, using native Spark expressions and a single hash join.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, list markers and copyright lines
are ignored, and equivalent spellings are normalized. Any other change in wording counts as a different licence. Each
document is matched in full to detect licence files, and by paragraph and line to detect notices.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    inline,
    length,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

from courseshelf.llm.columns import text_or_empty
from courseshelf.llm.licence_texts import get_known_digests, get_known_texts
from courseshelf.operators.skew import lookup_join, repartition_if_small

# Equivalent spellings in licence texts. Words are joined without spaces, so hyphenated forms need no entry.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# Does not match lines that only happen to start with "copyright", such as "copyright holders be liable".
COPYRIGHT_LINE_PATTERN = r"^[^\p{L}\p{N}©(]*+(?:©|\(c\)\s*+(?:\d{4}|copyright)|copyright:?\s*+(?:©|\(c\)|\d{4}|[<\[{]))"
LIST_MARKER_PATTERN = r"^[^\p{L}\p{N}]*+(?:\d{1,2}|[a-z]|[ivx]{1,4})[.)]\s"
# This line often follows a copyright line, so it is ignored except when matched on its own.
RIGHTS_RESERVED = "allrightsreserved"


def _canonicalize_line(line: Column) -> Column:
    spelling_map = create_map(*map(lit, chain(*SPELLING_VARIANTS.items())))
    without_marker = substr(
        line, length(regexp_extract(line, LIST_MARKER_PATTERN, 0)) + 1
    )
    words = split(without_marker, r"[^\p{L}\p{N}]+")
    normalized = transform(
        words,
        lambda word: when(word.isin(*SPELLING_VARIANTS), spelling_map[word]).otherwise(
            word
        ),
    )
    return when(line.rlike(COPYRIGHT_LINE_PATTERN), "").otherwise(
        concat_ws("", normalized)
    )


def canonicalize_lines(text: Column) -> Column:
    """Split ``text`` into canonicalized lines. Blank lines and copyright lines become empty strings."""
    normalized = replace(replace(text, lit("&"), lit(" and ")), lit("\r\n"), lit("\n"))
    return transform(split(lower(normalized), "[\r\n]"), _canonicalize_line)


def _remove_rights_reserved(lines: Column) -> Column:
    return array_remove(lines, RIGHTS_RESERVED)


def _join_canonical_lines(lines: Column) -> Column:
    return coalesce(
        nullif(concat_ws("", _remove_rights_reserved(lines)), lit("")), array_max(lines)
    )


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Return each built-in ``licence`` with a ``text`` (short licence, notice, header) or ``digest`` (long licence)."""

    def create_df(rows: list[tuple[str, str]], value_col: str) -> DataFrame:
        licences, values = zip(*rows)
        pairs = arrays_zip(
            lit(list(licences)).alias("licence"), lit(list(values)).alias(value_col)
        )
        return spark.range(1, numPartitions=1).select(inline(pairs))

    return create_df(get_known_texts(), "text").unionByName(
        create_df(get_known_digests(), "digest"), allowMissingColumns=True
    )


def read_licences(spark: SparkSession, path: str) -> DataFrame:
    """Read ``licence`` and ``text`` from files named ``<licence>.txt``, as in the SPDX licence list."""
    licence_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return spark.read.text(path, wholetext=True).select(
        licence_id.alias("licence"), col("value").alias("text")
    )


def compute_licence_digests(known_licences: DataFrame) -> DataFrame:
    """Map each canonical ``digest`` to its ``licence``, taking the lexicographically smallest if several share it.

    Rows of ``known_licences`` may provide a precomputed ``digest`` instead of a ``text``.
    """
    lines_df = known_licences.select(
        "licence", canonicalize_lines(text_or_empty("text")).alias("lines")
    )
    canonical_df = lines_df.select(
        "licence", _join_canonical_lines(col("lines")).alias("form")
    ).filter("form != ''")
    digests_df = canonical_df.select("licence", sha2("form", 256).alias("digest"))
    if "digest" in known_licences.columns:
        digests_df = digests_df.unionByName(known_licences.select("licence", "digest"))
    return digests_df.dropna().groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known_licences: DataFrame) -> DataFrame:
    """Match documents against the ``licence`` and ``text`` pairs in ``known_licences``, returning one row for each.

    ``canonical_sha256`` is the digest of the full text, and ``licence`` is the licence that matches the full text, if
    any. ``licences`` contains that licence, or otherwise the sorted licences matched by paragraphs and lines. Null and
    empty texts have no matches. Rows are deduplicated by id and text.
    """
    lines = col("lines")
    key_cols = ["doc_id", "text_hash"]
    lines_df = repartition_if_small(docs).select(
        "doc_id",
        xxhash64(text_or_empty("text")).alias("text_hash"),
        canonicalize_lines(text_or_empty("text")).alias("lines"),
    )
    blocks = split(concat_ws(" ", _remove_rights_reserved(lines)), "  +")
    paragraphs = transform(blocks, lambda block: replace(block, lit(" ")))
    candidates = concat(
        array(_join_canonical_lines(lines)), array_remove(concat(paragraphs, lines), "")
    )
    digests = transform(candidates, lambda candidate: sha2(candidate, 256))
    digests_df = lines_df.select(
        *key_cols, posexplode_outer(digests).alias("part", "digest")
    )

    is_full_text = col("part") == 0
    joined_df = lookup_join(
        digests_df,
        compute_licence_digests(known_licences),
        ["digest"],
        "doc_id",
        "left",
    )
    matches_df = (
        joined_df.filter(is_full_text | col("licence").isNotNull())
        .groupBy(*key_cols)
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
            F.max(when(is_full_text, col("licence"))).alias("licence"),
            sort_array(collect_set("licence")).alias("licences"),
        )
    )
    licences = when(col("licence").isNotNull(), array("licence")).otherwise(
        col("licences")
    )
    return matches_df.select(
        "doc_id", "canonical_sha256", "licence", licences.alias("licences")
    )
