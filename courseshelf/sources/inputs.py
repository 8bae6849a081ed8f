"""Read input tables from a directory where each table is a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from courseshelf.files import escape_glob_path
from courseshelf.schemas import INPUT_TABLES, RESPONSES
from courseshelf.sources.feeds import BOOKS, COURSES, FEEDS, Feed
from courseshelf.sources.tables import FileTable

PAGE_TABLES = {COURSES.source_name: "course_pages", BOOKS.source_name: "book_pages"}
MAX_LISTED_WORDS = 100_000


@dataclass(frozen=True)
class Inputs:
    """Batch and streaming reader for ``schemas.INPUT_TABLES``, with up to ``files_per_batch`` files per micro-batch."""

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    def table(self, name: str) -> DataFrame:
        """Read the full table, whether it was written by this library or by external tools."""
        file_table = self._stored(name)
        if file_table.is_own():
            return file_table.read()
        return self.spark.read.schema(file_table.schema).parquet(
            escape_glob_path(file_table.location)
        )

    def stream(self, name: str) -> DataFrame:
        """Stream the table's files as they arrive, regardless of their modification times."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
            recursiveFileLookup=self._stored(name).is_own(),
        )
        # The file stream source requires a directory or a glob, so use a glob to also support single-file tables.
        return reader.schema(INPUT_TABLES[name]).parquet(
            f"{escape_glob_path(self.folder)}/{name}[.]parquet"
        )

    def catalog(self) -> DataFrame:
        """Read the catalog table."""
        return self.table("courses")

    def recommendations(self) -> DataFrame:
        """Read the stored recommendation lists."""
        return self.table("stored_recommendations")

    def responses(
        self, feeds: Sequence[Feed] = FEEDS, *, streaming: bool = False
    ) -> DataFrame:
        """Union the recorded responses of ``feeds``, tagging each row with its ``source_name``."""
        read = self.stream if streaming else self.table
        tagged_pages = (
            read(PAGE_TABLES[feed.source_name]).withColumn(
                "source_name", lit(feed.source_name)
            )
            for feed in feeds
        )
        return union_sources(*(pages.to(RESPONSES) for pages in tagged_pages))

    def stop_words(self) -> list[str]:
        """Return the stop words excluded from similarity and ranking."""
        return self._word_list("stop_words")

    def subjects(self) -> list[str]:
        """Return the book subjects fetched in every run."""
        return self._word_list("book_subjects")

    def _stored(self, name: str) -> FileTable:
        return FileTable(
            self.spark, f"{self.folder}/{name}.parquet", INPUT_TABLES[name]
        )

    def _word_list(self, name: str) -> list[str]:
        """Collect a static, manually maintained list. Its size is limited because it is embedded in the query plan."""
        rows = self.table(name).take(MAX_LISTED_WORDS + 1)
        if len(rows) > MAX_LISTED_WORDS:
            raise ValueError(f"{name} may hold at most {MAX_LISTED_WORDS} rows")
        return sorted(word for (word,) in rows)


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union ``sources`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, sources)
