"""Explicit schemas for all input and output tables. Schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def record(base: StructType | None = None, /, **column_types: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


CATALOG = record(
    id=STRING,
    title=STRING,
    description=STRING,
    category=STRING,
    language=STRING,
    level=STRING,
    source_name=STRING,
    link=STRING,
    last_updated=TIMESTAMP,
)
ENTRY_COLUMNS = CATALOG.names[1:]
FACETS = ["category", "level", "language", "source_name"]

NEIGHBOR = record(title=STRING, link=STRING, score=DOUBLE)
RECOMMENDATIONS = record(id=STRING, neighbors=ArrayType(NEIGHBOR))

HARVEST_RUNS = record(
    run_id=LONG, started_at=TIMESTAMP, probe_status=INT, probe_body=STRING
)
COURSE_PAGES = record(
    fetch_id=LONG,
    run_id=LONG,
    page_offset=LONG,
    fetched_at=TIMESTAMP,
    elapsed_ms=INT,
    status=INT,
    error_text=STRING,
    body=STRING,
)
BOOK_PAGES = record(COURSE_PAGES, subject=STRING)
RESPONSES = record(BOOK_PAGES, source_name=STRING)
REJECTED_RESPONSES = record(RESPONSES, verdict=STRING)

BROWSE_REQUESTS = record(
    request_id=LONG,
    received_at=TIMESTAMP,
    search_text=STRING,
    category=STRING,
    level=STRING,
    language=STRING,
    source_name=STRING,
    page=STRING,
    page_limit=STRING,
)
LOOKUP_REQUESTS = record(
    request_id=LONG, received_at=TIMESTAMP, route=STRING, course_id=STRING
)

INPUT_TABLES = {
    "courses": CATALOG,
    "stored_recommendations": RECOMMENDATIONS,
    "harvest_runs": HARVEST_RUNS,
    "course_pages": COURSE_PAGES,
    "book_pages": BOOK_PAGES,
    "browse_requests": BROWSE_REQUESTS,
    "lookup_requests": LOOKUP_REQUESTS,
    "book_subjects": record(subject=STRING),
    "stop_words": record(word=STRING),
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema``. A missing column raises an error."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))
