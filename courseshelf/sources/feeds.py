"""Request URLs, record validation and normalization for the two paginated JSON feeds."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    isnull,
    lit,
    replace,
    struct,
    try_variant_get,
    url_encode,
    when,
)

from courseshelf.functions.entries import (
    FALLBACK_CATEGORY,
    FALLBACK_LANGUAGE,
    MAX_SUMMARY_TOPICS,
    UNKNOWN_TITLE,
    build_link,
    topic_summary,
)
from courseshelf.functions.json_fields import (
    first_or_default,
    is_json_null,
    has_json_path,
    get_json_string,
)

PAGE_SIZE = 100
BOOKS_PER_SUBJECT = 1000

# Subject slugs fetched from the book feed by default, covering the sciences and humanities.
BOOK_SUBJECTS = """
    computer_science mathematics physics chemistry biology medicine engineering architecture education management
    history art music law economics psychology philosophy political_science anthropology sociology
""".split()


@dataclass(frozen=True)
class Feed(ABC):
    """Base class for a feed served at ``endpoint``, with ``link_base`` as the URL prefix of its works."""

    endpoint: str
    link_base: str
    timeout_seconds: float | None = None

    source_name: ClassVar[str]
    list_key: ClassVar[str]

    @abstractmethod
    def page_url(self, subject: Column, offset: Column) -> Column:
        """Build the URL for one page of records."""

    @abstractmethod
    def is_faulty(self, record: Column) -> Column:
        """Return whether a JSON record fails validation, which causes its entire page to be rejected."""

    @abstractmethod
    def normalize(self, record: Column, subject_label: Column) -> Column:
        """Convert a JSON record to a struct of catalog columns, using defaults for invalid fields."""


class CourseFeed(Feed):
    """Course feed: a single paginated list whose total size is obtained with a probe request."""

    source_name = "Coursera"
    list_key = "elements"
    fields = ("name", "slug", "description", "primaryLanguages", "domainTypes")

    def probe_url(self) -> str:
        """Return the URL of the single-record request used to read ``paging.total``."""
        return f"{self.endpoint}?limit=1"

    def page_url(self, subject: Column, offset: Column) -> Column:
        query = f"?fields={','.join(self.fields)}&limit={PAGE_SIZE}&start="
        return concat(lit(self.endpoint + query), offset.cast("string"))

    def is_faulty(self, record: Column) -> Column:
        lacks_language = ~has_json_path(
            record, "$.primaryLanguages[0]"
        ) & has_json_path(record, "$.primaryLanguages")
        return lacks_language | is_json_null(record, "$.domainTypes[0]")

    def normalize(self, record: Column, subject_label: Column) -> Column:
        return struct(
            get_json_string(record, "$.name", "").alias("title"),
            get_json_string(record, "$.description", "").alias("description"),
            first_or_default(
                record, "$.domainTypes", "subdomainId", FALLBACK_CATEGORY
            ).alias("category"),
            first_or_default(
                record, "$.primaryLanguages", None, FALLBACK_LANGUAGE
            ).alias("language"),
            lit("Unknown").alias("level"),
            build_link(
                self.link_base, try_variant_get(record, "$.slug", "string")
            ).alias("link"),
        )


class BookFeed(Feed):
    """Book feed: one paginated list per subject. The requested subject becomes the book's category."""

    source_name = "OpenLibrary"
    list_key = "works"

    def page_url(self, subject: Column, offset: Column) -> Column:
        encoded_subject = replace(url_encode(subject), lit("+"), lit("%20"))
        query = f".json?details=true&limit={PAGE_SIZE}&offset="
        return concat(
            lit(f"{self.endpoint}/"), encoded_subject, lit(query), offset.cast("string")
        )

    def is_faulty(self, record: Column) -> Column:
        has_null_topic = exists(
            F.slice(self._topics(record), 1, MAX_SUMMARY_TOPICS), isnull
        )
        return coalesce(has_null_topic, lit(False))

    def normalize(self, record: Column, subject_label: Column) -> Column:
        return struct(
            get_json_string(record, "$.title", UNKNOWN_TITLE).alias("title"),
            topic_summary(self._topics(record)).alias("description"),
            subject_label.alias("category"),
            lit(FALLBACK_LANGUAGE).alias("language"),
            lit("N/A").alias("level"),
            build_link(
                self.link_base, try_variant_get(record, "$.key", "string")
            ).alias("link"),
        )

    @staticmethod
    def _topics(record: Column) -> Column:
        return try_variant_get(record, "$.subject", "array<string>")


COURSES = CourseFeed(
    "https://courses.example/api/courses.v1", "https://courses.example/learn/"
)
BOOKS = BookFeed(
    "https://books.example/subjects", "https://books.example", timeout_seconds=30
)
FEEDS = (COURSES, BOOKS)


def switch_by_feed(
    feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]
) -> Column:
    """Return a column that evaluates ``build_expr(feed)`` for the feed matching each row's ``source_name``."""
    return coalesce(
        *(
            when(col("source_name") == feed.source_name, build_expr(feed))
            for feed in feeds
        )
    )


def is_work_link(link: Column, feeds: Sequence[Feed] = FEEDS) -> Column:
    """Return false if the link is null or is only a feed's base URL with no slug or key, and true otherwise."""
    return link.isNotNull() & ~link.isin([feed.link_base for feed in feeds])
