from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import parse_json, upper

from courseshelf.functions.entries import (
    build_link,
    get_ingest_timestamp,
    slug_label,
    snippet,
    topic_summary,
)
from courseshelf.functions.json_fields import (
    ROOT_PATH,
    get_json_string,
    get_json_integer,
    json_type,
    parse_json_document,
)
from courseshelf.functions.keys import canonical_id, digest, build_entry_id
from courseshelf.functions.parameters import facet_options, parse_paging_param
from courseshelf.functions.scores import (
    distance_to_score,
    match_percent,
    score_to_distance,
)
from courseshelf.functions.times import utc_day, utc_hour
from tests.helpers import EPOCH, evaluate_expression


def test_parse_json_document_requires_exactly_one_value(spark):
    cases = {
        ' {"a": 1}\n': True,
        "null": True,
        "{} {}": False,
        "{}]": False,
        "1,2": False,
        "": False,
        None: False,
    }
    assert evaluate_expression(
        spark, lambda text: parse_json_document(text).isNotNull(), cases
    ) == list(cases.values())


def test_get_json_string_uses_default_only_for_missing_keys(spark):
    cases = {
        '{"a": " x\\n"}': " x\n",
        '{"a": ""}': "",
        '{"a": null}': None,
        '{"A": "x"}': "none",
    }
    assert evaluate_expression(
        spark, lambda text: get_json_string(parse_json(text), "$.a", "none"), cases
    ) == list(cases.values())


def test_get_json_integer_returns_null_for_non_integers(spark):
    cases = {
        "480": 480,
        "-1": -1,
        "480.0": None,
        "1e2": None,
        '"480"': None,
        "true": None,
    }
    assert evaluate_expression(
        spark,
        lambda text: get_json_integer(parse_json_document(text), ROOT_PATH),
        cases,
    ) == list(cases.values())


def test_json_types(spark):
    cases = {
        '"1"': "string",
        "1.5": "number",
        "false": "boolean",
        "[1]": "array",
        "{}": "object",
        "null": "null",
    }
    assert evaluate_expression(
        spark, lambda text: json_type(parse_json(text)), cases
    ) == list(cases.values())


def test_labels_and_links(spark):
    assert evaluate_expression(
        spark, slug_label, ["political_science", "ART", "sci-fi"]
    ) == ["Political Science", "Art", "Sci-fi"]
    assert evaluate_expression(
        spark, lambda slug: build_link("base/", slug), ["x", None]
    ) == ["base/x", "base/"]


def test_topic_summary_drops_nulls_after_applying_limit(spark):
    topic_lists = [["a", None, "c", "d", "e", "f"], [""], [None], [], None]
    expected = ["Topics: a, c, d, e", "Topics: ", *["No description available"] * 3]
    assert (
        evaluate_expression(spark, topic_summary, topic_lists, "array<string>")
        == expected
    )


def test_snippet_truncates_by_code_points(spark):
    expected = ["🎓" * 100 + "...", " short...", "No description", "No description"]
    assert (
        evaluate_expression(spark, snippet, ["🎓" * 101, " short", "", None])
        == expected
    )


def test_match_percent_rounds_half_away_from_zero(spark):
    scores = [0.125, -0.125, 1.0, float("nan"), float("-inf"), None]
    assert evaluate_expression(spark, match_percent, scores, "double") == [
        13,
        -13,
        100,
        None,
        None,
        None,
    ]


def test_distance_and_score_conversions_round_trip(spark):
    scores = [distance_to_score(1.1), 1 - 1e-12]
    assert evaluate_expression(spark, score_to_distance, scores, "double") == [
        pytest.approx(1.1),
        0.0,
    ]


def test_parse_paging_param_reads_leading_integer(spark):
    cases = {
        "2nd": 2,
        " +5": 5,
        "2.9": 2,
        "1e2": 1,
        "0": 20,
        "ten": 20,
        None: 20,
        "-1": None,
        "9" * 400: None,
    }
    assert evaluate_expression(
        spark, lambda text: parse_paging_param(text, 20), cases
    ) == list(cases.values())


def test_facet_options_exclude_null_empty_and_duplicate_values(spark):
    assert evaluate_expression(spark, facet_options, ["en", "All", "", None]) == [
        ["All", "en"],
        ["All"],
        ["All"],
        ["All"],
    ]


def test_canonical_id_accepts_generated_ids_and_rejects_malformed_ids(spark):
    assert evaluate_expression(
        spark,
        lambda text: canonical_id(upper(build_entry_id(text))) == build_entry_id(text),
        ["x"],
    ) == [True]
    assert (
        evaluate_expression(spark, canonical_id, ["a" * 23, "a" * 24 + "\n", "g" * 24])
        == [None] * 3
    )


def test_digest_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [["a", None], [None, "a"], ["a", ""], ["", "a"], [None, None]]
    assert len(
        set(
            evaluate_expression(
                spark, lambda pair: digest(pair[0], pair[1]), pairs, "array<string>"
            )
        )
    ) == len(pairs)


def test_timestamps_are_bucketed_in_utc(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)]
    assert evaluate_expression(spark, utc_day, timestamps, "timestamp") == [
        date(1969, 12, 31)
    ]
    assert evaluate_expression(spark, utc_hour, timestamps, "timestamp") == [
        datetime(1969, 12, 31, 23, tzinfo=UTC)
    ]
    assert evaluate_expression(
        spark, lambda _: get_ingest_timestamp(EPOCH), ["any"]
    ) == [EPOCH]
