"""Test that the skew helpers match their naive equivalents and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from courseshelf.operators import skew
from courseshelf.operators.ordering import (
    with_adjacent_values,
    number_rows,
    rank_by_count,
    with_range_partitions,
)
from courseshelf.plans import browse, catalog
from tests.helpers import (
    assert_same_rows,
    entry,
    get_physical_plan,
    run_sql,
    settings,
    get_reference_sql,
    values,
    write_tables,
)

NUM_ROWS = 3000


@pytest.fixture
def rows(spark):
    """Build a skewed DataFrame in which two thirds of the rows have key 0 and some keys are null."""
    key = when(col("id") % 3 > 0, 0).when(col("id") % 50 > 0, col("id") % 200)
    return spark.range(NUM_ROWS).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(100).select(
        col("id").alias("key"), (col("id") * 7).alias("value")
    )


def get_max_partition_fraction(df):
    return max(values(df.groupBy(spark_partition_id()).count(), "count")) / NUM_ROWS


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [skew.salted_join, skew.lookup_join])
def test_skew_joins_match_plain_join(rows, table, join, how):
    for right_df in (table, table.filter("key < 0")):
        assert_same_rows(
            join(rows, right_df, ["key"], "id", how), rows.join(right_df, "key", how)
        )


def test_hot_key_is_distributed_across_partitions(spark, rows, table):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        totals_df = skew.with_group_totals(
            rows.fillna(-1), "key", "id", size=(F.sum, lit(1))
        )
        assert get_max_partition_fraction(rows.join(table, "key", "left")) > 0.66
        assert (
            get_max_partition_fraction(
                skew.salted_join(rows, table, ["key"], "id", "left")
            )
            < 0.45
        )
        assert get_max_partition_fraction(totals_df) < 0.45


def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, rows, table, monkeypatch
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(
            skew.lookup_join(rows, table, ["key"], "id")
        )
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
        assert "Broadcast" not in get_physical_plan(
            skew.lookup_join(rows, table, ["key"], "id")
        )


def test_browse_catalog_matches_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            browse.browse_catalog(spark, awkward_dir),
            run_sql(awkward_dir, get_reference_sql(browse.browse_catalog)),
        )


def test_group_totals_match_window_aggregates(rows):
    keyed_df = rows.select(struct("key").alias("group"), "id")
    window = Window.partitionBy("group")
    totals_df = skew.with_group_totals(
        keyed_df, "group", "id", size=(F.sum, lit(1)), least=(F.min, col("id"))
    )
    expected = keyed_df.withColumns(
        {"size": count("*").over(window), "least": F.min("id").over(window)}
    )
    assert_same_rows(totals_df.drop("group"), expected.drop("group"))


def test_explode_range_distributes_full_range_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "RANGE_CHUNK", 70)
    bounds_df = spark.createDataFrame(
        [(5, 5 + NUM_ROWS), (2, 2), (0, -3)], "start int, stop int"
    )
    exploded_df = skew.explode_range(bounds_df, col("start"), col("stop"), "n")
    assert values(exploded_df, "n") == list(range(5, 5 + NUM_ROWS))
    assert get_max_partition_fraction(exploded_df) < 0.3


def test_number_rows_matches_window_row_number(rows):
    rows = rows.fillna(-1).select("key", "id")
    window = Window.partitionBy("key")
    position = row_number().over(window.orderBy("id")).cast("long") - 1
    expected = rows.withColumns(
        {"total": count("*").over(window), "position": position}
    )
    assert_same_rows(
        number_rows(with_range_partitions(rows, "id"), ["key"], "id"), expected
    )


def test_adjacent_values_cross_range_partition_boundaries(spark):
    numbers = list(range(0, 90, 3))
    expected = list(zip(numbers, [None, *numbers], [*numbers[1:], None]))
    assert (
        sorted(
            values(
                with_adjacent_values(spark.range(0, 90, 3), "id"),
                "id",
                "previous",
                "next",
            )
        )
        == expected
    )


def test_rank_by_count_matches_window_rank(rows):
    views_df = rows.withColumn("views", col("id") % 4)
    window = Window.partitionBy("key").orderBy(desc("views"))
    expected = views_df.withColumn("rank", rank().over(window).cast("long"))
    assert_same_rows(rank_by_count(views_df, ["key"], "views", "id"), expected)


@pytest.mark.parametrize("stretch", [1, 7, 150, 400])
def test_course_history_with_hot_key_spanning_all_range_partitions(
    spark, tmp_path, stretch
):
    versions = [
        entry(n, "AB"[n // stretch % 2], hours=n // 2, link="hot") for n in range(400)
    ]
    input_dir = write_tables(tmp_path, courses=[*versions, entry(999)])
    assert_same_rows(
        catalog.course_history(spark, input_dir),
        run_sql(input_dir, get_reference_sql(catalog.course_history)),
    )
