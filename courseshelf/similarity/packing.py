"""Encode vectors as their source term counts for shuffles and storage: 3 bytes per bucket instead of 12."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    struct,
    transform,
    try_divide,
    when,
)

from courseshelf.operators.features import (
    attach_idf_metadata,
    get_idf_metadata,
    scale_by_bucket,
)

_UNPACKED_COLUMNS = ("buckets", "weights")


@dataclass(frozen=True)
class Packing:
    """Replaces ``buckets`` and ``weights`` with a ``packed`` column wherever ``idf`` can restore them losslessly.

    Other vectors, such as those with a count that overflows a byte, stay unpacked. Without ``idf``, nothing is packed.
    """

    idf: list[float] | None

    @classmethod
    def of(cls, vectors: DataFrame) -> "Packing":
        """Create a packing from the IDF weights used to build ``vectors``."""
        has_counts = "packed" in vectors.columns or {"counts", "norm"} <= set(
            vectors.columns
        )
        return cls(get_idf_metadata(vectors) if has_counts else None)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that hold a vector after ``pack``."""
        return (*_UNPACKED_COLUMNS, "packed") if self.idf else _UNPACKED_COLUMNS

    def pack(self, vectors: DataFrame) -> DataFrame:
        """Convert the vectors to the compact format used for shuffles and storage."""
        if not self.idf:
            return vectors.drop("packed")
        if "packed" not in vectors.columns:
            buckets = col("buckets").try_cast("array<smallint>")
            counts = col("counts").try_cast("array<tinyint>")
            packed_df = vectors.withColumn(
                "packed",
                struct(buckets.alias("buckets"), counts.alias("counts"), "norm"),
            )
            is_lossless = (col("norm") > 0) & (col("weights") == self._weights())
            vectors = packed_df.withColumn(
                "packed", when(is_lossless, col("packed"))
            ).drop("counts", "norm")
        return vectors.withColumns(
            {
                name: when(col("packed").isNull(), col(name))
                for name in _UNPACKED_COLUMNS
            }
        )

    def non_zero(self, df: DataFrame) -> DataFrame:
        """Filter the output of ``pack`` to rows with a non-zero vector."""
        has_weight = exists("weights", lambda weight: weight != 0)
        return df.filter(
            col("packed").isNotNull() | has_weight if self.idf else has_weight
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore ``buckets`` and ``weights``. The ``packed`` column is kept so that repacking is free."""
        if not self.idf:
            return df
        restored = {
            "buckets": coalesce("buckets", _unpack_buckets()),
            "weights": coalesce("weights", self._weights()),
        }
        return attach_idf_metadata(df.withColumns(restored), self.idf)

    def unpack_tile(self, tile: pa.Table) -> pa.Table:
        """Unpack an Arrow tile within a task. Row order is not preserved."""
        if not self.idf:
            return tile.select([name for name in tile.column_names if name != "packed"])
        packed, tile = tile["packed"], tile.drop_columns("packed")
        buckets, counts, norms = packed.drop_null().flatten()
        lengths = pc.list_value_length(buckets).to_numpy()
        flat_buckets, flat_counts = (
            pc.list_flatten(array).to_numpy().astype(np.int32)
            for array in (buckets, counts)
        )
        flat_weights = (
            flat_counts
            * np.array(self.idf)[flat_buckets]
            / norms.to_numpy().repeat(lengths)
        )
        rows = tile.filter(packed.is_valid())
        offsets = np.append(0, lengths.cumsum())
        for name, values in zip(_UNPACKED_COLUMNS, (flat_buckets, flat_weights)):
            restored = pa.ListArray.from_arrays(offsets, values, rows.field(name).type)
            rows = rows.set_column(
                rows.column_names.index(name), rows.field(name), restored
            )
        return pa.concat_tables([rows, tile.filter(packed.is_null())])

    def _weights(self) -> Column:
        tf_idf = scale_by_bucket(_unpack_buckets(), col("packed.counts"), self.idf)
        return transform(tf_idf, lambda weight: try_divide(weight, col("packed.norm")))


def _unpack_buckets() -> Column:
    return col("packed.buckets").cast("array<int>")
