"""Test that the n-gram join returns the same matches as evaluating every regex against every title."""

import logging
import random

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    format_string,
    lit,
    reflect,
    regexp_like,
    when,
)

from courseshelf.functions.patterns import (
    fold_case,
    to_case_insensitive_pattern,
    is_valid_pattern,
    required_literals,
)
from courseshelf.operators import skew, title_search
from courseshelf.operators.title_search import match_titles
from courseshelf.plans import browse
from tests.helpers import (
    EPOCH,
    entry,
    evaluate_expression,
    hex_id,
    values,
    write_tables,
)

TITLE_ALPHABET = "aabbc ßẞİıiσςΣK🎓+|"
REGEX_TOKENS = r"""
    . * + ? | ^ $ ( ) (?: (?! (?<= (?x) (?-i) [ ] [^ - && {0} {1,2} {2} \\ \+ \| \( \] \d \b \1 \Q \E \x61 #
""".split()


def test_random_patterns_match_brute_force_results(spark):
    rng = random.Random(3)
    tokens = [*TITLE_ALPHABET[:-2] * 2, *REGEX_TOKENS, "ab", "abca", "(a|b)", "[ab]"]
    searches = {"".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(6000)}
    titles = [
        "",
        None,
        "a\nb",
        *(
            "".join(rng.choices(TITLE_ALPHABET, k=rng.randint(1, 14)))
            for _ in range(80)
        ),
    ]
    searches |= {title for title in titles if title}
    searches_df = spark.createDataFrame(
        [(text,) for text in searches], "search_text string"
    )
    entries_df = spark.createDataFrame(list(enumerate(titles)), "id int, title string")

    text = col("search_text")
    is_match = when(
        is_valid_pattern(text), regexp_like("title", to_case_insensitive_pattern(text))
    )
    expected = values(
        searches_df.crossJoin(entries_df).filter(is_match), "search_text", "id"
    )
    assert len(expected) > 10_000
    assert (
        values(match_titles(searches_df, entries_df), "search_text", "id") == expected
    )


def test_fold_case_unifies_characters_java_treats_as_equal(spark):
    def call_character_method(method, code_point):
        return reflect(lit("java.lang.Character"), lit(method), code_point)

    code_points_df = (
        spark.range(0x20000)
        .select(col("id").cast("int"))
        .filter(~col("id").between(0xD800, 0xDFFF))
    )
    simple_fold = call_character_method(
        "toLowerCase", call_character_method("toUpperCase", col("id")).cast("int")
    )
    fold_counts_df = code_points_df.groupBy(simple_fold.alias("same")).agg(
        count_distinct(fold_case(format_string("%c", "id")))
    )
    assert (
        values(fold_counts_df.toDF("same", "folds").filter("folds > 1"), "same") == []
    )


def test_extracts_required_literals_from_common_patterns(spark):
    cases = {
        "^intro": ["intro"],
        "applied|advanced": ["applied", "advanced"],
        r"part \d$": ["part "],
        "colou?r (maps|atlas)": ["colo"],
        "a.*basics[0-9]{2}": ["basics"],
        "(?x) s p a c e d": [""],
        "(python|java)": ["python", "java"],
        "(?:intro) to python": [" to python"],
        r"python\p{L}": ["python"],
        "((a|b)c)+ (?!for)beginners": ["beginners"],
        "(python|java)?": [""],
        "(python)|r": ["", "r"],
    }
    assert evaluate_expression(spark, required_literals, cases) == list(cases.values())


def test_invalid_searches_are_logged_and_do_not_affect_others(spark, caplog):
    searches_df = spark.createDataFrame(
        [("(",), ("δεδο",), ("δεδο",), ("",), (None,)], "search_text string"
    )
    entries_df = spark.createDataFrame([(1, "ΔΕΔΟΜΕΝΑ ( δεδο")], "id int, title string")
    with caplog.at_level(logging.WARNING):
        assert values(match_titles(searches_df, entries_df), "search_text") == ["δεδο"]
    assert "1 invalid search" in caplog.text


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_pattern_joins_only_titles_containing_its_rarest_ngram(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    titles = [f"Introduction to {topic}" for topic in ("Python", "Java", "maps", "art")]
    searches = ["introduction to maps", "(python|java)", "introduction to nothing"]
    searches_df = spark.createDataFrame(
        [(text,) for text in searches], "search_text string"
    )
    candidates_df = title_search._find_candidates(
        searches_df,
        spark.createDataFrame(list(enumerate(titles)), "id int, title string"),
    )
    assert values(candidates_df, "search_text", "id") == [
        (searches[1], 0),
        (searches[1], 1),
        (searches[0], 2),
    ]


def test_deep_recursion_succeeds_and_catastrophic_backtracking_fails_in_isolation(
    spark, tmp_path, caplog
):
    # Synthetic ReDoS patterns: deep recursion on a long title, and exponential backtracking.
    searches = [r"(\w|\s)*$", r"^(x|xx)+\1y\d", "maps", "nothing"]
    requests = [
        {"request_id": n, "search_text": text, "received_at": EPOCH}
        for n, text in enumerate(searches)
    ]
    titles = ["word " * 1000, "x" * 80 + "y", "maps", "xxy1"]
    folder = write_tables(
        tmp_path,
        courses=[entry(*args) for args in enumerate(titles)],
        browse_requests=requests,
    )
    responses = set(
        values(
            browse.browse_catalog(spark, folder), "request_id", "status", "total_items"
        )
    )
    assert responses == {(0, 200, 4), (1, 500, None), (2, 200, 1), (3, 200, 0)}
    assert "Gave up on 1 searches" in caplog.text
    expected_matches = [
        *((searches[0], hex_id(n)) for n in range(4)),
        ("maps", hex_id(2)),
    ]
    assert (
        values(browse.search_titles(spark, folder), "search_text", "id")
        == expected_matches
    )
    assert values(browse.unanswered_searches(spark, folder), "search_text") == [
        "nothing"
    ]
