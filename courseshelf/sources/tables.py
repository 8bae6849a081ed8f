"""Table storage: file-backed tables with atomic commits, and database tables accessed through connectors."""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split, struct, substring_index
from pyspark.sql.types import StructField, StructType

from courseshelf.files import Folder, escape_glob_path
from courseshelf.operators.ordering import max_row_per_group
from courseshelf.operators.skew import repartition_if_small
from courseshelf.schemas import conform_to_schema
from courseshelf.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    create_scratch_folder,
)
from courseshelf.session import setting

# Supported file formats and the options each needs for a lossless write/read round trip.
FILE_FORMATS = {
    "parquet": {"compression": "zstd"},
    "orc": {},
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
        "timeZone": "UTC",
        "mode": "FAILFAST",
    },
}
# Supported database connectors and the option each uses for the table name.
CONNECTORS = {"mongodb": "collection", "jdbc": "dbtable"}
# Document store field names for the key and the neighbor list.
DOCUMENT_NAMES = {"id": "_id", "neighbors": "similar_courses"}

# Subdirectories hidden from external readers: uncommitted writes, upserts since the last snapshot, superseded writes.
PENDING = "_pending"
CHANGES = "_changes"
HISTORY = "_history"
WRITE_PREFIX = "write="
UPSERTS_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class Table(ABC):
    """Base class for a table with a declared ``schema``. ``stored_names`` maps column names to their storage names."""

    spark: SparkSession
    location: str
    schema: StructType
    key: Sequence[str] = ("id",)
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    stored_names: Mapping[str, str] = field(default_factory=dict)

    @abstractmethod
    def read_labeled(self) -> DataFrame:
        """Read the table with a ``write_label`` column identifying the write that stored each row ('' if unknown)."""

    @abstractmethod
    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows``, keeping all existing rows."""

    @abstractmethod
    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``."""

    @abstractmethod
    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert ``rows``, replacing existing rows with the same key. Expects one row per key."""

    @abstractmethod
    def has(self, label: str) -> bool:
        """Return whether a write with this label is known to have been committed."""

    def settle(self) -> None:
        """Compact any outstanding upserts so that they are visible to tools that read the storage directly."""

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.read_labeled().drop("write_label")

    def read_existing(self) -> DataFrame:
        """Read a required table, raising if it has no rows so that a mistyped location isn't treated as empty."""
        rows = self.read()
        if rows.isEmpty():
            raise ValueError(f"There are no rows at {self.location}")
        return rows

    def _load(
        self, options: Mapping[str, str], paths: list[str] | None = None
    ) -> DataFrame:
        storage_fields = [
            StructField(self.stored_names.get(col.name, col.name), col.dataType)
            for col in self.schema
        ]
        reader = (
            self.spark.read.format(self.format)
            .options(**options)
            .schema(StructType(storage_fields))
        )
        return reader.load(paths).toDF(*self.schema.names)

    def _save(self, rows: DataFrame, mode: str, options: Mapping[str, str]) -> None:
        output = conform_to_schema(rows, self.schema).withColumnsRenamed(
            dict(self.stored_names)
        )
        with setting(self.spark, SHUFFLE_CLEANUP_SETTING, "true"):
            output.write.format(self.format).options(**options).mode(mode).save()

    def _without_keys_of(self, rows: DataFrame, excluded_rows: DataFrame) -> DataFrame:
        excluded_keys = excluded_rows.select(struct(*self.key).alias("_key"))
        return rows.join(excluded_keys, struct(*self.key) == F.col("_key"), "left_anti")


class _Write(NamedTuple):
    """Metadata for a single write. The fields are joined with dots to form its directory name."""

    number: str
    kind: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return WRITE_PREFIX + ".".join(self)


class FileTable(Table):
    """A file-backed table on any Hadoop file system. Supports one writer at a time.

    Each write is a regular Spark write to a hidden staging directory, committed by renaming it into place. Readers
    therefore never see a partial write, and a job can overwrite the table it is reading. Writes with a ``label``
    are idempotent: repeating one has no effect.

    External tools see a plain table partitioned by ``write``, in which upserts appear after the next ``settle``.
    Superseded rows move to a hidden history directory, as the library never deletes from a user-supplied location.

    Plain files or directories written by external tools are read-only through this class.
    """

    def read_labeled(self) -> DataFrame:
        writes = self._current()
        if not writes:
            empty = self.spark.createDataFrame([], self.schema).limit(0)
            rows = (
                self._load(self._options(), [escape_glob_path(self.location)])
                if self._is_foreign()
                else empty
            )
            return rows.withColumn("write_label", lit(""))
        upserts = [write for write in writes if write.kind == "upsert"]
        rows = self._load_writes([write for write in writes if write.kind != "upsert"])
        if upserts:
            changes = self._load_writes(upserts)
            rows = self._without_keys_of(rows, changes).union(
                max_row_per_group(changes, self.key, ["write_number"])
            )
        return rows.drop("write_number")

    def append(self, rows: DataFrame, label: str = "") -> None:
        self._write(rows, "append", label)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``. This invalidates DataFrames previously read from the table."""
        self._write(rows, "replace", label)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Write only the changed rows, periodically compacting the whole table to keep reads cheap."""
        self._write(rows, "upsert" if self._current() else "append", label)
        if len(self._writes_in(CHANGES)) > UPSERTS_PER_SNAPSHOT:
            self.settle()

    def settle(self) -> None:
        if self._writes_in(CHANGES):
            self.replace(self.read())

    def has(self, label: str) -> bool:
        return bool(label) and any(
            write.label == label for write in self._writes_in("", CHANGES, HISTORY)
        )

    def is_own(self) -> bool:
        """Return whether the location was written through this class."""
        return any(
            name == PENDING or name.startswith(WRITE_PREFIX)
            for name in self._place("").names()
        )

    def folders(self) -> list[str]:
        """Return the subdirectories that make up the current version of the table."""
        return [self._folder(write) for write in self._current()]

    def _write(self, rows: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-', unlike {label!r}"
            )
        if self._is_foreign():
            raise ValueError(
                f"{self.location} holds other files; copy them into a new table first"
            )
        if not self.has(label):
            next_number = (
                max((int(write.number) for write in self._current()), default=0) + 1
            )
            write = _Write(f"{next_number:010d}", kind, label, uuid.uuid4().hex[:8])
            self._place(PENDING).create()
            self._save(
                rows,
                "errorifexists",
                {**self._options(), "path": f"{self.location}/{PENDING}/{write.name}"},
            )
            self._place(f"{PENDING}/{write.name}").move_into(
                self._place(CHANGES if kind == "upsert" else "")
            )
        # Archive superseded writes. This also completes an overwrite that was interrupted just after its commit.
        for superseded in sorted(
            set(self._writes_in("", CHANGES)) - set(self._current())
        ):
            Folder(self.spark, self._folder(superseded)).move_into(self._place(HISTORY))

    def _load_writes(self, writes: list[_Write]) -> DataFrame:
        rows = self._load(
            self._options(), [escape_glob_path(self._folder(write)) for write in writes]
        )
        name_parts = split(substring_index("_metadata.file_path", "/", -2), r"\.")
        return rows.withColumns(
            {"write_number": name_parts[0], "write_label": name_parts[2]}
        )

    def _writes_in(self, *subdirs: str) -> list[_Write]:
        names = (
            name
            for subdir in subdirs
            for name in self._place(subdir).names()
            if name.startswith(WRITE_PREFIX)
        )
        return sorted(
            _Write(*name.removeprefix(WRITE_PREFIX).split(".")) for name in names
        )

    def _current(self) -> list[_Write]:
        writes = self._writes_in("", CHANGES)
        return writes[
            max(
                (i for i, write in enumerate(writes) if write.kind == "replace"),
                default=0,
            ) :
        ]

    def _is_foreign(self) -> bool:
        return not self.is_own() and bool(self._place("").names())

    def _place(self, subdir: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{subdir}")

    def _folder(self, write: _Write) -> str:
        return (
            f"{self.location}/{CHANGES}/{write.name}"
            if write.kind == "upsert"
            else f"{self.location}/{write.name}"
        )

    def _options(self) -> dict[str, str]:
        return {**FILE_FORMATS[self.format], **self.options}


class ConnectorTable(Table):
    """A database table or collection accessed through one of the ``CONNECTORS``.

    Write atomicity depends on the connector. Labels are not stored. Instead, a labeled append skips rows whose key
    already exists, so a retry inserts only the rows that earlier attempts did not write.
    """

    def read_labeled(self) -> DataFrame:
        return self._load(self._options()).withColumn("write_label", lit(""))

    def append(self, rows: DataFrame, label: str = "") -> None:
        if label:
            self._save(
                rows.limit(0), "append", self._options()
            )  # Create the table if it does not exist.
            rows = materialize(self._without_keys_of(rows, self.read()))
        self._save(rows, "append", self._options())

    def replace(self, rows: DataFrame, label: str = "") -> None:
        # The rows may be derived from this table, so materialize them before the overwrite clears it.
        self._save(materialize(rows), "overwrite", self._options())

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        self.replace(
            self._without_keys_of(self.read(), rows).union(
                conform_to_schema(rows, self.schema)
            )
        )

    def has(self, label: str) -> bool:
        return False

    def _options(self) -> dict[str, str]:
        return {CONNECTORS[self.format]: self.location, **self.options}


def open_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    format: str = "parquet",
    **settings,
) -> Table:
    """Open ``location`` as a ``FileTable`` if ``format`` is a file format, or as a ``ConnectorTable`` otherwise."""
    if format not in FILE_FORMATS and format not in CONNECTORS:
        raise ValueError(
            f"The format must be one of {[*FILE_FORMATS, *CONNECTORS]}, not {format!r}"
        )
    table_cls = FileTable if format in FILE_FORMATS else ConnectorTable
    return table_cls(spark, location, schema, format=format, **settings)


def create_scratch_table(
    spark: SparkSession, name: str, schema: StructType, **settings
) -> FileTable:
    """Create an empty table in the cluster's shared scratch directory."""
    return FileTable(spark, create_scratch_folder(spark, name), schema, **settings)


def copy_to_scratch_table(rows: DataFrame, name: str) -> FileTable:
    """Copy ``rows`` to a new scratch table so that a job can run without modifying its input."""
    table = create_scratch_table(rows.sparkSession, name, rows.schema)
    table.replace(repartition_if_small(rows))
    return table
