import random
from collections import Counter

import regex

from courseshelf.operators.spelling import (
    KEY_PREFIX_LENGTH,
    find_nearest_words,
    suggest_corrections,
)
from courseshelf.plans.browse import suggest_search_corrections
from courseshelf.sources.inputs import Inputs
from tests.helpers import entry, make_df, values

COLUMNS = ["word", "suggestion", "edits", "entry_count"]


def distance(source, target):
    """Return the Levenshtein distance, capped at 3."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        if min(row) > 2:
            break
    return min(row[-1], 3)


def get_expected_suggestion(word, counts):
    edits, _, best = min(
        (distance(word, candidate), -count, candidate)
        for candidate, count in counts.items()
    )
    return (word, best, edits, counts[best]) if edits <= 2 else (word, None, None, None)


def test_nearest_words_match_brute_force_across_word_lengths_and_scripts(spark):
    # The synthetic words use 1- to 4-byte UTF-8 characters and are deliberately close in edit distance.
    rng, alphabet = random.Random(0), "abé語𐐨"

    def add_typos(word):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randint(0, 1) :]
            )
        return word or "a"

    stems = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, KEY_PREFIX_LENGTH + 5), 60]
    ]
    counts = {add_typos(stem): rng.randint(1, 3) for stem in stems for _ in range(20)}
    words = {add_typos(stem) for stem in stems for _ in range(20)}
    vocabulary = spark.createDataFrame(
        list(counts.items()), "word string, entry_count bigint"
    )
    actual = find_nearest_words(
        spark.createDataFrame([(word,) for word in words], "word string"), vocabulary
    )
    expected = [get_expected_suggestion(word, counts) for word in sorted(words)]
    assert {row[2] for row in expected} == {0, 1, 2, None}
    assert values(actual, *COLUMNS) == [row for row in expected if row[1]]


def test_corrects_only_unknown_words_in_unmatched_plain_text_searches(spark):
    titles = [
        "Maps, maps and MOPS",
        "Mops",
        "Introduction",
        "Δεδομένα",
        None,
        "x" * 5000,
    ]
    catalog = make_df(
        spark, [entry(number, title) for number, title in enumerate(titles)]
    )
    search_texts = [
        *["Mips and mips"] * 2,
        "intro",
        "and maps",
        "mips?",
        "mips\n",
        "ΔΕΔΟΜΕΝΑ",
        "qqqqq",
        " ",
        "",
        None,
    ]
    searches = spark.createDataFrame(
        [(text,) for text in search_texts], "search_text string"
    )
    assert values(suggest_corrections(searches, catalog), "search_text", *COLUMNS) == [
        ("Mips and mips", "mips", "mops", 1, 2),
        ("ΔΕΔΟΜΕΝΑ", "δεδομενα", "δεδομένα", 1, 1),
        ("qqqqq", "qqqqq", None, None, None),
    ]


def test_corrections_for_logged_searches_match_brute_force(spark, sample_dir):
    def tokenize(text):
        return set(regex.findall(r"[\p{L}\p{M}]+", text.lower()))

    inputs = Inputs(spark, sample_dir)
    titles = list(filter(None, values(inputs.catalog(), "title")))
    counts = Counter(word for title in titles for word in tokenize(title))
    all_titles = "\n".join(titles)
    search_texts = set(
        filter(None, values(inputs.table("browse_requests"), "search_text"))
    )
    plain_texts = (
        text for text in search_texts if regex.fullmatch(r"[\p{L}\p{M} ]+", text)
    )
    unmatched_texts = (
        text for text in plain_texts if not regex.search(f"(?i){text}", all_titles)
    )
    expected = Counter(
        (text, *get_expected_suggestion(word, counts))
        for text in unmatched_texts
        for word in tokenize(text) - counts.keys()
    )
    assert any(row[2] for row in expected)
    assert (
        Counter(
            values(
                suggest_search_corrections(spark, sample_dir), "search_text", *COLUMNS
            )
        )
        == expected
    )
