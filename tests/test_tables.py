import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from courseshelf.schemas import CATALOG, INT, STRING, record
from courseshelf.scratch import get_shared_folder, stage
from courseshelf.sources import tables
from courseshelf.sources.tables import DOCUMENT_NAMES, FileTable, open_table
from tests.awkward import courses
from tests.helpers import assert_same_rows, make_df, values

COUNTS_SCHEMA = record(id=STRING, n=INT)


@pytest.fixture
def table(spark, tmp_path):
    return FileTable(spark, str(tmp_path / "a table"), COUNTS_SCHEMA)


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(
        spark, [dict(zip(COUNTS_SCHEMA.names, row)) for row in rows], COUNTS_SCHEMA
    )


@pytest.mark.parametrize("format", tables.FILE_FORMATS)
def test_values_round_trip_in_every_format(spark, tmp_path, format):
    catalog_df = make_df(spark, courses())
    catalog_table = open_table(spark, str(tmp_path), CATALOG, format)
    assert catalog_table.read().schema == CATALOG and catalog_table.read().isEmpty()
    catalog_table.append(catalog_df)
    assert_same_rows(catalog_table.read(), catalog_df)


def test_labeled_append_is_idempotent(table, counts):
    for label in ["first", "second", "first"]:
        table.append(counts((label, 1)), label)
    assert values(table.read_labeled(), "id", "write_label") == [
        ("first", "first"),
        ("second", "second"),
    ]


def test_replace_can_read_from_same_table_and_retains_history(table, counts):
    table.append(counts(("a", 1), ("b", 2)))
    table.replace(table.read().filter("n > 1"))
    assert values(table.read(), "id") == ["b"]
    assert values(
        table.spark.read.parquet(f"{table.location}/{tables.HISTORY}/*"), "id"
    ) == ["a", "b"]
    assert len(table.folders()) == 1


def test_external_readers_see_current_snapshot(spark, table, counts):
    def read_as_plain_parquet():
        recursive_reader = spark.read.option("recursiveFileLookup", True)
        results = (
            spark.read.parquet(table.location),
            recursive_reader.parquet(table.location),
            pq.read_table(table.location),
        )
        return {tuple(values(result, "id", "n")) for result in results}

    table.append(counts(("a", 1)))
    table.append(counts(("b", 1)))
    assert read_as_plain_parquet() == {(("a", 1), ("b", 1))}
    table.replace(counts(("c", 1)))
    table.upsert(counts(("c", 2)))
    assert read_as_plain_parquet() == {(("c", 1),)}
    table.settle()
    assert read_as_plain_parquet() == {(("c", 2),)}


def test_retry_completes_replace_interrupted_after_commit(spark, table, counts):
    table.append(counts(("old", 1)))
    (old_folder,) = map(Path, table.folders())
    table.replace(counts(("new", 1)), "weekly")
    Path(table.location, tables.HISTORY, old_folder.name).rename(old_folder)
    assert values(table.read(), "id") == ["new"]
    table.replace(counts(("again", 1)), "weekly")
    assert values(spark.read.parquet(table.location), "id") == ["new"]


def test_failed_write_raises_and_leaves_table_unchanged(spark, table, counts):
    table.append(counts(("a", 1)))
    failing_df = spark.range(40, numPartitions=4).withColumn(
        "n", when(col("id") == 39, raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df, "retry")
    assert (
        values(table.read(), "id")
        == values(spark.read.parquet(table.location), "id")
        == ["a"]
    )
    table.replace(counts(("b", 2)), "retry")
    assert values(table.read(), "id") == ["b"]


def test_upserts_replace_by_key_across_snapshots(table, counts, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_PER_SNAPSHOT", 2)
    for n in range(5):
        table.upsert(counts((None, n), (f"k{n % 3}", n)), f"batch{n}")
    table.upsert(counts((None, 99)), "batch1")
    assert values(table.read(), "id", "n") == [
        ("k0", 3),
        ("k1", 4),
        ("k2", 2),
        (None, 4),
    ]
    assert len(table.folders()) == 2
    for _ in range(3):
        table.upsert(table.read().withColumn("n", col("n") + 1))
    assert values(table.read(), "n") == [5, 6, 7, 7]


def test_externally_written_files_are_read_only(table, counts):
    counts(("a", 1)).write.parquet(table.location)
    with pytest.raises(ValueError, match="other files"):
        table.replace(counts())
    assert values(table.read(), "id") == ["a"]


def test_document_store_uses_mapped_field_names_and_save_modes(spark, tmp_path, counts):
    class FakeCollection(DataSourceReader, DataSourceWriter):
        def __init__(self, options, overwrite=False):
            self.file = Path(options["database"], options["collection"])
            self.overwrite = overwrite

        def read(self, partition):
            return (
                (row["_id"], row["n"])
                for row in map(json.loads, self.file.read_text().splitlines())
            )

        def write(self, iterator):
            message = WriterCommitMessage()
            message.lines = [json.dumps(row.asDict()) + "\n" for row in iterator]
            return message

        def commit(self, messages):
            with self.file.open("w" if self.overwrite else "a") as file:
                file.writelines(line for message in messages for line in message.lines)

    class FakeMongoDataSource(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            return FakeCollection(self.options)

        def writer(self, schema, overwrite):
            return FakeCollection(self.options, overwrite)

    spark.dataSource.register(FakeMongoDataSource)
    options = {"database": str(tmp_path)}
    store = open_table(
        spark,
        "counts",
        COUNTS_SCHEMA,
        "mongodb",
        options=options,
        stored_names=DOCUMENT_NAMES,
    )
    # Simulate a partial load followed by two retries.
    for rows in ([("a", 1)], [("a", 1), ("b", 1)], [("a", 1), ("b", 1)]):
        store.append(counts(*rows), "weekly")
    assert values(store.read(), "id") == ["a", "b"]
    store.upsert(counts(("b", 2)))
    assert values(store.read(), "id", "n") == [("a", 1), ("b", 2)]


def test_staging_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_staging_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    stage(spark.range(3).repartition(2))
    assert spark.conf.getAll == original_conf


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
