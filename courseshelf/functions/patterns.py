"""Helpers for treating search strings as Unicode case-insensitive Java regular expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_prepend,
    concat,
    greatest,
    lit,
    log10,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_reflect,
    upper,
    when,
)

IGNORE_CASE_FLAGS = "(?iu)"
MAX_BACKTRACKING_STEPS = 10**9

# Escapes and character classes that match a single character or are zero-width.
_ESCAPE = r"\\(?:[dDsSwWbBAzZ]|[pP]\{[\w=]+\}|[pP][A-Z]|\p{Punct})"
_FLAT_CLASS = r"\[\^?[^\[\]^\\][^\[\]\\]*\]"
# A group or lookaround with no nested groups, and the body of such a group when it is not optional.
_FLAT_GROUP = r"\((?:\?<?[=!]|\?:|(?!\?))[^()\[\]\\]*\)"
_REQUIRED_GROUP = r"\((?:\?:|(?!\?))([^()\[\]\\]*)\)(?!\+*[*?{])"
_OPTIONAL_CHARACTER = r"(?s)[^\\()\[\]{}|]\+?(?:[*?]|\{[0-9]+(?:,[0-9]*)?\})"
_MAX_GROUP_DEPTH = 3
_COMPLEX_SYNTAX = r"[\\()\[\]{}]"
_METACHARACTER = r"[.^$+*?]"


def to_case_insensitive_pattern(search: Column) -> Column:
    """Convert a search string to a case-insensitive regex."""
    return concat(lit(IGNORE_CASE_FLAGS), search)


def is_valid_pattern(search: Column) -> Column:
    """Return whether ``search`` compiles as a Java regex. Matching with an invalid pattern would fail the job."""
    return try_reflect(
        lit("java.util.regex.Pattern"),
        lit("compile"),
        to_case_insensitive_pattern(search),
    ).isNotNull()


def fold_case(text: Column) -> Column:
    """Case-fold ``text`` so that characters a search treats as equal map to the same string in any context."""
    # Lowercasing a dotted capital I adds a combining dot, which regex matching does not expect. Removing
    # it between lower() and upper() also prevents the optimizer from eliminating the lower() call.
    return upper(replace(lower(text), lit("\u0307"), lit("")))


def required_literals(search: Column) -> Column:
    """Extract prefilter literals: every match of a valid ``search`` contains at least one of them, ignoring case.

    Returns the longest literal substring of each alternative, taken from either the whole pattern or a required
    group. Where no literal is guaranteed, it falls back to the empty string, which every title contains, so the
    prefilter has no false negatives.
    """

    def pick_most_selective(pattern: Column) -> Column:
        collapsed_patterns = [pattern]
        for _ in range(_MAX_GROUP_DEPTH):
            collapsed_patterns.append(
                regexp_replace(collapsed_patterns[-1], _FLAT_GROUP, ".")
            )
        can_use_groups = ~collapsed_patterns[1].rlike(r"[\\()\[\]|]")
        required_groups = regexp_extract_all(
            when(can_use_groups, pattern).otherwise(""), lit(_REQUIRED_GROUP), 1
        )
        candidates = transform(
            array_prepend(required_groups, collapsed_patterns[-1]), _extract_literals
        )
        return array_max(transform(candidates, _selectivity_sort_key))["literals"]

    simplified = regexp_replace(regexp_replace(search, _ESCAPE, "."), _FLAT_CLASS, ".")
    return transform(array(simplified), pick_most_selective)[0]


def estimate_backtracking_cost(search: Column) -> Column:
    """Return a struct of the pattern features that bound backtracking steps, for use by ``is_safe_to_match``."""
    masked = regexp_replace(search, r"(?s)\\c?.|\(\?[imsu-]+\)", "_")

    def count_matches(pattern: str) -> Column:
        return regexp_count(masked, lit(pattern))

    return struct(
        count_matches("[*+{]").alias("loops"),
        count_matches(r"\||(?<!\()\?").alias("forks"),
        count_matches(r"[0-9](?=[0-9,]*\})").alias("digits"),
        masked.rlike(r"\)[*+{]|\(\?[a-zA-Z]*x").alias("repeats_groups"),
    )


def is_safe_to_match(cost: Column, text: Column) -> Column:
    """Return whether a pattern can be matched on ``text`` without catastrophic backtracking or a JVM stack overflow.

    ``cost`` comes from ``estimate_backtracking_cost``. A match can start, and each quantifier can end, at any position,
    and each branch doubles the paths. A quantified group repeats every choice and grows the stack at each character.
    """
    length = F.length(text) + 2
    log_base_steps = (cost["loops"] + 1) * log10(length) + cost["forks"] * math.log10(2)
    log_group_steps = length * log10(cost["loops"] + cost["forks"] + 1) + cost["digits"]
    return when(
        cost["repeats_groups"], greatest(log_base_steps, log_group_steps)
    ).otherwise(log_base_steps) <= math.log10(MAX_BACKTRACKING_STEPS)


def _extract_literals(flat: Column) -> Column:
    simplified = regexp_replace(flat, _OPTIONAL_CHARACTER, ".")
    return transform(
        split(
            when(~simplified.rlike(_COMPLEX_SYNTAX), simplified).otherwise(""), r"\|"
        ),
        _longest_literal,
    )


def _selectivity_sort_key(literals: Column) -> Column:
    min_length = array_min(transform(literals, lambda literal: F.length(literal)))
    return struct(min_length, -size(literals), literals.alias("literals"))


def _longest_literal(alternative: Column) -> Column:
    literals = split(alternative, _METACHARACTER)
    return array_max(
        transform(
            literals, lambda literal: struct(F.length(literal), literal.alias("run"))
        )
    )["run"]
