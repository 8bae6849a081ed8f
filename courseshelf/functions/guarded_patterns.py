"""Regex matching with a timeout, for patterns that could hang the JVM's regex engine or overflow its stack.

The ``regex`` package keeps its state on the heap and supports timeouts. Patterns are first translated from Java
syntax where the dialects differ: quoted literals, ASCII shorthand classes, end anchors and the Turkish forms of i.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MATCH_TIMEOUT_SECONDS = 1.0
# ``regex`` unrolls counted quantifiers at compile time, so cap the product of their counts.
MAX_UNROLLING = 100_000
_SHORTHAND_CLASSES = {"d": "0-9", "s": r"\t-\r\x20", "w": "0-9A-Z_a-z"}
_ESCAPE_TRANSLATIONS = {
    **{rf"\{letter}": f"[{members}]" for letter, members in _SHORTHAND_CLASSES.items()},
    **{
        rf"\{letter.upper()}": f"[^{members}]"
        for letter, members in _SHORTHAND_CLASSES.items()
    },
    r"\z": r"\Z",
    r"\Z": r"(?=\n?\Z)",
}
_TURKISH_I_TO_ASCII = str.maketrans("İı", "Ii")


def _compile_pattern(search: str) -> "regex.Pattern":
    def translate_escape(escape: "regex.Match") -> str:
        return (
            _ESCAPE_TRANSLATIONS.get(escape[0], escape[0])
            if escape[1] is None
            else regex.escape(escape[1])
        )

    if (
        math.prod(max(int(count), 1) for count in regex.findall(r"\{(\d+)", search))
        > MAX_UNROLLING
    ):
        raise regex.error("too many repeats")
    pattern = regex.sub(
        r"(?s)\\Q(.*?)(?:\\E|\Z)|\\.",
        translate_escape,
        search.translate(_TURKISH_I_TO_ASCII),
    )
    return regex.compile(f"(?V1i-f){pattern}")


def match_with_timeout(title: Column, search: Column) -> Column:
    """Return whether ``search`` matches within ``title``, ignoring case, or null on a timeout or regex failure."""

    @arrow_udf("boolean")
    def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        failed_patterns = set()
        for titles, searches in batches:
            pattern_cache, results = {}, []
            for text, pattern in zip(titles.to_pylist(), searches.to_pylist()):
                is_match = None
                if pattern not in failed_patterns:
                    try:
                        pattern_cache[pattern] = pattern_cache.get(
                            pattern
                        ) or _compile_pattern(pattern)
                        is_match = bool(
                            pattern_cache[pattern].search(
                                text.translate(_TURKISH_I_TO_ASCII),
                                timeout=MATCH_TIMEOUT_SECONDS,
                            )
                        )
                    except (regex.error, TimeoutError, MemoryError, RecursionError):
                        failed_patterns.add(pattern)
                results.append(is_match)
            yield pa.array(results, pa.bool_())

    return match(title, search)
