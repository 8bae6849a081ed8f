"""Helpers for building test inputs and comparing results."""

import importlib
import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from courseshelf.functions.keys import digest
from courseshelf.schemas import CATALOG, INPUT_TABLES
from courseshelf.sources.transports import Response, Transport

EPOCH = datetime(2024, 11, 1, tzinfo=UTC)


def at(hours):
    return None if hours is None else EPOCH + timedelta(hours=hours)


def hex_id(number):
    return f"{number:024x}"


def entry(number, title="", description=None, category="maps", hours=0, **overrides):
    return {
        "id": hex_id(number),
        "title": title,
        "description": description,
        "category": category,
        "language": "en",
        "level": "Unknown",
        "source_name": "Coursera",
        "link": f"https://courses.example/learn/w{number}",
        "last_updated": at(hours),
        **overrides,
    }


def run(run_id, total):
    body = json.dumps({"paging": {"total": total}})
    return {
        "run_id": run_id,
        "started_at": EPOCH,
        "probe_status": 200,
        "probe_body": body,
    }


def page(fetch_id, body, run_id=1, page_offset=0, hours=2000, **overrides):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    task = {"run_id": run_id, "page_offset": page_offset}
    response = {
        "fetched_at": at(hours),
        "elapsed_ms": 10 * fetch_id,
        "status": 200,
        "body": text,
    }
    return {"fetch_id": fetch_id, **task, **response, **overrides}


def echoing_feeds(broken_offset=None):
    """Return a stub transport that reports 250 courses and serves one record per page, echoing the request."""

    class EchoTransport(Transport):
        def send(self, request):
            if request["url"].endswith("?limit=1"):
                return Response(200, json.dumps({"paging": {"total": 250}}))
            if request["page_offset"] == broken_offset:
                raise TimeoutError("read timed out")
            text = f"{request['url']} {request['timeout_seconds']}"
            return Response(
                200,
                json.dumps({"elements": [{"name": text}], "works": [{"title": text}]}),
            )

    return EchoTransport()


def make_df(spark, rows, schema=CATALOG):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_vector_df(spark, matrix, categories=None, **columns):
    """Build a DataFrame with one sparse vector per row of ``matrix`` and IDs starting at 0."""
    table = {
        "id": pa.array(range(len(matrix)), pa.int64()),
        "category": pa.array(
            ["a"] * len(matrix) if categories is None else categories, pa.string()
        ),
        "buckets": pa.array(
            [np.flatnonzero(row) for row in matrix], pa.list_(pa.int32())
        ),
        "weights": pa.array([row[row != 0] for row in matrix], pa.list_(pa.float64())),
        **columns,
    }
    return spark.createDataFrame(pa.table(table)).withColumn(
        "fingerprint", digest("buckets", "weights")
    )


def random_vectors(count, width=60, filled=5, seed=0):
    """Generate sparse unit vectors with few distinct weights, so that many scores tie."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((count, width))
    for row in matrix:
        row[rng.choice(width, filled, replace=False)] = rng.integers(1, 4, filled)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def add_input_file(data_dir, table_name, rows):
    """Append a Parquet part file to an input table."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name])), part_path
    )


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        add_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def get_reference_sql(query):
    """Return the equivalent DuckDB SQL for a built-in query, or None if there is none."""
    if query.__module__.endswith(".learning"):
        return None
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as dictionaries."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def values(result, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    return [
        row[0] if len(columns) == 1 else row for row in _sorted_tuples(result, columns)
    ]


def _sorted_tuples(result, columns):
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)),
        key=_sort_key,
    )


def _sort_key(row):
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | list | None)
    ]
    return (
        [value is None for value in row],
        exact_values,
        [round(value, 7) for value in row if isinstance(value, float)],
    )


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and allowing a 1e-9 float tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        *(_sorted_tuples(table, table.column_names) for table in (actual, expected))
    ):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_same, got, wanted))
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and all(
            map(_same, got.values(), wanted.values())
        )
    return got == wanted


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate a column expression on each input and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return df.select(expression(df["value"])).toArrow().column(0).to_pylist()


def connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def settings(spark, changes):
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in changes:
            spark.conf.unset(name)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, query):
    """Return the shuffle bytes written while building and executing the DataFrame returned by ``query``."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    query().write.format("noop").mode("overwrite").save()
    return get_total_shuffle_bytes() - bytes_before
