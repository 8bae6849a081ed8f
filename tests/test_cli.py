import json

import pytest

from courseshelf import cli
from courseshelf.plans.browse import list_categories
from courseshelf.plans.streams import stream_facet_values
from courseshelf.schemas import CATALOG, RECOMMENDATIONS
from courseshelf.sources.tables import FileTable
from courseshelf.sources.transports import Transport
from tests.helpers import (
    assert_same_rows,
    echoing_feeds,
    entry,
    make_df,
    hex_id,
    values,
)


@pytest.fixture
def command(spark, tmp_path, awkward_dir):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path`` and ``INPUTS`` to the input folder."""

    def run(command_line):
        argv = [
            arg.replace("@", f"{tmp_path}/").replace("INPUTS", awkward_dir)
            for arg in command_line.split()
        ]
        args = cli.parse_arguments(argv)
        args.run(spark, args)

    return run


def test_catalog_lifecycle_end_to_end(spark, tmp_path, command, capsys):
    catalog = FileTable(spark, f"{tmp_path}/catalog", CATALOG, format="orc")
    recommendations = FileTable(
        spark, f"{tmp_path}/lists", RECOMMENDATIONS, format="orc"
    )
    catalog_args = "--catalog @catalog --format orc"
    command("dump --catalog INPUTS/courses.parquet --documents @dump")
    command(f"load --documents @dump {catalog_args}")
    command(
        f"refresh --inputs INPUTS {catalog_args} --recommendations @lists --records @log --batch-id w1 --search sampling"
    )
    count_before_compaction = catalog.read().count()
    command(f"compact {catalog_args} --records @log")
    command(f"repair {catalog_args} --recommendations @lists --records @log")
    command(f"publish {catalog_args} --recommendations @lists --documents @site")
    assert catalog.read().count() < count_before_compaction
    assert (
        set()
        < set(values(recommendations.read(), "id"))
        < set(values(catalog.read(), "id"))
    )
    assert_same_rows(
        spark.read.json(f"{tmp_path}/site").select("id"), catalog.read().select("id")
    )

    command(f"browse {catalog_args} --title ^votes --category Sci-fi")
    assert [
        json.loads(line)["title"] for line in capsys.readouterr().out.splitlines()
    ] == ["Votes é"]


def test_job_output_can_be_served_and_queried(spark, tmp_path, command, capsys):
    def run_and_parse(command_line):
        command(command_line)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    catalog_args = "--catalog @lake/courses.parquet"
    command(
        f"refresh --inputs INPUTS {catalog_args} --recommendations @lists --records @log --batch-id w1"
    )
    catalog = spark.read.parquet(f"{tmp_path}/lake/courses.parquet")
    categories = set(values(catalog, "category"))
    assert len(categories) > 1
    assert {
        row.get("category") for row in run_and_parse(f"categories {catalog_args}")
    } == categories
    assert (
        set(values(list_categories(spark, f"{tmp_path}/lake"), "category"))
        == categories
    )
    facets = stream_facet_values(spark, f"{tmp_path}/lake")
    assert set(values(facets.filter("facet = 'category'"), "value")) == categories

    course = spark.read.parquet(f"{tmp_path}/lists").join(catalog, "id").first()
    responses = run_and_parse(f"details {catalog_args} {course.id} {'0' * 24} nonsense")
    assert [(row["status"], row.get("link")) for row in responses] == [
        (200, course.link),
        (404, None),
        (400, None),
    ]
    responses = run_and_parse(f"similar --recommendations @lists {course.id} unknown")
    assert [row.get("link") for row in responses] == [
        *(neighbor.link for neighbor in course.neighbors),
        None,
    ]


def test_fetch_raises_and_logs_when_all_requests_fail(command, monkeypatch, caplog):
    class FailingTransport(Transport):
        def send(self, request):
            raise OSError("no such host")

    monkeypatch.setattr(cli, "HttpTransport", FailingTransport)
    with pytest.raises(ConnectionError, match="no usable page"):
        command("fetch --landing @landing --subjects art --run-id 1 --parallelism 2")
    assert (
        "OpenLibrary: 0 of 10 pages are usable; owed: {'no_response': 10}"
        in caplog.text
    )


def test_fetch_to_index_end_to_end(spark, tmp_path, command, monkeypatch):
    monkeypatch.setattr(cli, "HttpTransport", echoing_feeds)
    catalog = FileTable(spark, f"{tmp_path}/catalog", CATALOG)
    feed_args = (
        "--landing @landing --subjects art --book-link-base https://shelf.example"
    )
    for run_id in (1, 2):
        command(f"fetch {feed_args} --run-id {run_id} --parallelism 2")
        command(f"resume {feed_args} --catalog @catalog --records @log")
        command("index --catalog @catalog --index @index")
    command(f"merge {feed_args} --catalog @catalog --records @log")
    command("backfill --catalog @catalog --recommendations @lists")
    assert (
        values(catalog.read(), "link")
        == ["https://courses.example/learn/"] * 6 + ["https://shelf.example"] * 20
    )
    for location in ("index/lists", "lists"):
        recommendations = FileTable(
            spark, f"{tmp_path}/{location}", RECOMMENDATIONS
        ).read()
        assert values(recommendations, "id") == values(catalog.read(), "id")


def test_ingest_to_retire_end_to_end(spark, tmp_path, command, monkeypatch, capsys):
    def run_and_get_values(command_line, field):
        command(command_line)
        return [
            json.loads(line)[field] for line in capsys.readouterr().out.splitlines()
        ]

    monkeypatch.setattr(cli, "HttpTransport", echoing_feeds)
    duplicates = [
        entry(n, "Cartography", hours=None, link="https://courses.example/learn/maps")
        for n in (1, 2)
    ]
    FileTable(spark, f"{tmp_path}/catalog", CATALOG).append(make_df(spark, duplicates))
    catalog_args = "--catalog @catalog --records @log"
    feed_args = "--landing @landing --subjects art"
    assert run_and_get_values(
        f"ingest {feed_args} {catalog_args} --run-id 1 --parallelism 2", "written_rows"
    ) == [3, 10]
    command(f"compact {catalog_args}")
    assert run_and_get_values(f"details {catalog_args} {hex_id(1)}", "id") == [
        hex_id(2)
    ]
    assert run_and_get_values(
        "suggest --catalog @catalog kartographi", "suggestion"
    ) == ["cartography"]
    command(f"retire {feed_args} --catalog @catalog --archive @archive")
    assert values(spark.read.parquet(f"{tmp_path}/archive"), "id") == [hex_id(2)]


def test_runs_query_by_name(spark, tmp_path, command):
    command("query list_categories --inputs INPUTS --output @menu")
    assert "maps " in values(spark.read.parquet(f"{tmp_path}/menu"), "category")


def test_recommend_rejects_mistyped_catalog_path(command):
    with pytest.raises(ValueError, match="no rows"):
        command("recommend --catalog @typo --recommendations @lists")


def test_harvest_requires_exactly_one_source():
    with pytest.raises(SystemExit):
        cli.parse_arguments("harvest --catalog c --records r --batch-id b".split())
