"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba ce di fo gu han jel kim lor mun ña pé qui rö sa tu".split()
# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = "key spans row data findings plan rank pattern label root block weight size lines part digest _salt".split()


def generate_text(seed, num_words):
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text, seed, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts):
    """Build a documents DataFrame from ``(doc_id, text)`` tuples or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(docs):
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def preserves_conflicting_columns(rows):
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
