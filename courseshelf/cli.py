"""Command-line interface. Run with ``python -m courseshelf <command> ...`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courseshelf.jobs import cataloging, fetching, harvesting, ingesting, recommending
from courseshelf.jobs.harvesting import Harvest
from courseshelf.operators import browsing, request_logs, spelling
from courseshelf.operators.features import english_stop_words
from courseshelf.plans.directory import discover_queries
from courseshelf.schemas import (
    CATALOG,
    FACETS,
    HARVEST_RUNS,
    RECOMMENDATIONS,
    REJECTED_RESPONSES,
    RESPONSES,
)
from courseshelf.session import build_session
from courseshelf.similarity.hashing import (
    SEED,
    Hashing,
    RandomProjections,
    WeightedSampling,
)
from courseshelf.similarity.matching import Rules
from courseshelf.sources.feeds import (
    BOOK_SUBJECTS,
    BOOKS,
    COURSES,
    BookFeed,
    CourseFeed,
)
from courseshelf.sources.inputs import Inputs
from courseshelf.sources.tables import (
    CONNECTORS,
    DOCUMENT_NAMES,
    FILE_FORMATS,
    FileTable,
    Table,
    open_table,
)
from courseshelf.sources.transports import HttpTransport

SEARCHES = {
    "exact": None,
    "sampling": WeightedSampling,
    "projections": RandomProjections.for_search,
}


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# Reusable argument groups, referenced by name in COMMANDS.
ARGUMENTS = {
    "catalog": {
        "--catalog": {"required": True, "help": "location of the catalog table"}
    },
    "storage": {
        "--format": {
            "default": "parquet",
            "choices": [*FILE_FORMATS, *CONNECTORS],
            "help": "of catalog and lists",
        },
        "--option": {
            "type": _setting,
            "action": "append",
            "default": [],
            "help": "NAME=VALUE for that format",
        },
    },
    "lists": {
        "--recommendations": {
            "required": True,
            "help": "location of the recommendation table",
        }
    },
    "records": {
        "--records": {
            "required": True,
            "help": "folder for quarantined rows, logs and redirects",
        }
    },
    "responses": {
        "--inputs": {"help": "folder of input tables with recorded runs and pages"},
        "--landing": {"help": "or else the folder that 'fetch' wrote to"},
    },
    "batch": {
        "--batch-id": {
            "required": True,
            "help": "names this append; repeating it changes nothing",
        }
    },
    "feeds": {
        "--course-endpoint": {"default": COURSES.endpoint},
        "--course-link-base": {"default": COURSES.link_base},
        "--book-endpoint": {"default": BOOKS.endpoint},
        "--book-link-base": {"default": BOOKS.link_base},
        "--subjects": {"nargs": "+", "default": BOOK_SUBJECTS},
    },
    "run": {
        "--landing": {
            "required": True,
            "help": "folder for the runs and their raw responses",
        },
        "--run-id": {"type": int, "required": True},
        "--parallelism": {
            "type": int,
            "default": 32,
            "help": "requests in flight at most",
        },
    },
    "rules": {
        "--neighbors": {"type": int, "default": Rules().k},
        "--max-distance": {"type": float, "default": Rules().max_distance},
        "--break-ties": {
            "action": "store_true",
            "help": "cut each list at --neighbors, smaller ids first",
        },
        "--stop-words": {
            "type": Path,
            "help": "text file of stop words; English ones by default",
        },
    },
    "search": {
        "--search": {
            "choices": SEARCHES,
            "default": "exact",
            "help": "'sampling' suits very large categories",
        },
        "--seed": {"type": int, "default": SEED},
    },
    "index": {
        "--index": {
            "required": True,
            "help": "folder of the saved weights, vectors and lists",
        },
        "--rebuild": {
            "action": "store_true",
            "help": "start over and fit the weights anew",
        },
    },
    "documents": {
        "--documents": {"required": True, "help": "folder of JSON documents"}
    },
    "request": {
        f"--{name.replace('_', '-')}": {}
        for name in ["title", *FACETS, "page", "limit"]
    },
    "archive": {
        "--archive": {"required": True, "help": "folder for the retired entries"}
    },
    "redirects": {
        "--records": {
            "help": "the folder given to 'compact', to follow the redirects of removed ids"
        }
    },
    "searches": {
        "searches": {"nargs": "+", "metavar": "SEARCH", "help": "title searches"}
    },
    "ids": {"ids": {"nargs": "+", "metavar": "ID", "help": "ids of entries"}},
    "query": {
        "name": {
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "--inputs": {"required": True, "help": "folder of input tables"},
        "--output": {
            "help": "new Parquet folder for the result; by default its first rows are shown"
        },
        "--location": {"help": "for a stream: folder for its tables and progress"},
        "--interval": {
            "help": "for a stream: keep running and look for files this often, such as '1 minute'"
        },
    },
}


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch one run's pages over HTTP into the landing table. A rerun fetches only missing or failed pages."""
    runs, landing = _open_landing_tables(spark, args)
    fetching.fetch_run(
        args.run_id,
        args.subjects,
        HttpTransport(),
        runs,
        landing,
        args.parallelism,
        *_build_feeds(args),
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Fetch one run, append its entries to the catalog and log its outcome. Fails if no page is usable."""
    run_ids = spark.range(args.run_id, args.run_id + 1).toDF("run_id")
    tables = (
        *_open_landing_tables(spark, args),
        _open_catalog_table(spark, args),
        ingesting.open_run_log(spark, f"{args.records}/run_log"),
    )
    run_log = ingesting.fetch_and_load(
        run_ids,
        args.subjects,
        HttpTransport(),
        *tables,
        args.parallelism,
        *_build_feeds(args),
    )
    _print_json_rows(run_log.orderBy("source_name"))
    if run_log.filter("lost_pages < requested_pages").isEmpty():
        raise ConnectionError(
            f"Run {args.run_id} got no usable page; check the feeds' endpoints"
        )


def harvest(spark: SparkSession, args: Namespace) -> None:
    """Append the records of all runs to the catalog as a single batch."""
    harvesting.ingest(
        _load_harvest(spark, args),
        _open_catalog_table(spark, args),
        _open_rejected_pages_table(spark, args),
        args.batch_id,
    )


def resume(spark: SparkSession, args: Namespace) -> None:
    """Incrementally append the records of runs that this command has not loaded yet."""
    loaded_runs = FileTable(
        spark, f"{args.records}/loaded_runs", harvesting.LOADED_RUNS_SCHEMA
    )
    harvesting.load_pending_runs(
        _load_harvest(spark, args), _open_catalog_table(spark, args), loaded_runs
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the records of all runs into the catalog, preserving the ids of existing works."""
    quarantine = FileTable(spark, f"{args.records}/bare_links", CATALOG)
    harvesting.merge(
        _load_harvest(spark, args), _open_catalog_table(spark, args), quarantine
    )
    _open_catalog_table(spark, args).settle()


def recommend(spark: SparkSession, args: Namespace) -> None:
    """Recompute all recommendations and overwrite the recommendations table."""
    catalog = _open_catalog_table(spark, args)
    recommendations = _open_recommendations_table(spark, args)
    recommending.rebuild(
        catalog.read_existing(),
        recommendations,
        _stop_words(args),
        _rules(args),
        _build_hashing_scheme(args),
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Append the records of all runs to the catalog, then recompute recommendations."""
    tables = (
        _open_catalog_table(spark, args),
        _open_rejected_pages_table(spark, args),
        _open_recommendations_table(spark, args),
    )
    recommending.refresh(
        _load_harvest(spark, args),
        *tables,
        _stop_words(args),
        args.batch_id,
        _rules(args),
        _build_hashing_scheme(args),
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing recommendation lists and delete the lists of removed entries."""
    recommending.backfill(
        _open_catalog_table(spark, args).read_existing(),
        _open_recommendations_table(spark, args),
        _stop_words(args),
        _rules(args),
    )


def index(spark: SparkSession, args: Namespace) -> None:
    """Add new catalog entries to a persisted recommendation index, building the index if it does not exist."""
    recommendation_index = recommending.RecommendationIndex.at(
        spark, args.index, _stop_words(args), _rules(args)
    )
    update_fn = (
        recommendation_index.build
        if args.rebuild or not recommendation_index.is_built()
        else recommendation_index.add
    )
    update_fn(_open_catalog_table(spark, args).read_existing())


def repair(spark: SparkSession, args: Namespace) -> None:
    """Drop dangling, duplicate and self-referencing links from stored recommendations and refresh their titles."""
    dropped_elements = FileTable(
        spark, f"{args.records}/dropped_elements", recommending.DROPPED_ELEMENTS
    )
    recommending.repair(
        _open_catalog_table(spark, args).read_existing(),
        _open_recommendations_table(spark, args),
        dropped_elements,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the catalog to the latest entry per work and record a redirect for each removed id."""
    catalog = _open_catalog_table(spark, args)
    cataloging.compact(
        catalog.read_existing(),
        catalog,
        _open_redirects_table(spark, args),
        _build_feeds(args),
    )


def retire(spark: SparkSession, args: Namespace) -> None:
    """Move works that no longer appear in complete feed listings from the catalog to an archive."""
    cataloging.retire(
        _load_harvest(spark, args),
        _open_catalog_table(spark, args),
        FileTable(spark, args.archive, CATALOG),
    )


def dump(spark: SparkSession, args: Namespace) -> None:
    """Export the catalog as JSON documents in document-store format."""
    cataloging.open_catalog_document_table(spark, args.documents).replace(
        _open_catalog_table(spark, args).read_existing()
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the catalog with the entries in a directory of JSON documents."""
    _open_catalog_table(spark, args).replace(
        cataloging.open_catalog_document_table(spark, args.documents).read_existing()
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one JSON document per entry, with its details and recommendations."""
    cataloging.publish(
        _open_catalog_table(spark, args).read_existing(),
        _open_recommendations_table(spark, args).read(),
        args.documents,
    )


def browse(spark: SparkSession, args: Namespace) -> None:
    """Print one page of entries matching a title regex and facet filters, as JSON lines."""
    facets = {facet: getattr(args, facet) for facet in FACETS}
    _print_json_rows(
        browsing.browse(
            _open_catalog_table(spark, args).read_existing(),
            args.title,
            facets,
            args.page,
            args.limit,
        )
    )


def suggest(spark: SparkSession, args: Namespace) -> None:
    """Print the closest title word for each unknown word in searches with no results, as JSON lines."""
    searches = spark.createDataFrame(
        [(text,) for text in args.searches], "search_text string"
    )
    _print_json_rows(
        spelling.suggest_corrections(
            searches, _open_catalog_table(spark, args).read_existing()
        ).orderBy("search_text", "word")
    )


def categories(spark: SparkSession, args: Namespace) -> None:
    """Print the catalog's categories, as JSON lines."""
    _print_json_rows(
        browsing.list_categories(
            _open_catalog_table(spark, args).read_existing()
        ).orderBy("category")
    )


def details(spark: SparkSession, args: Namespace) -> None:
    """Print the entry for each id, or an error status if the lookup fails, as JSON lines."""
    requests = _build_lookup_requests(spark, args, "detail")
    catalog = _open_catalog_table(spark, args).read_existing()
    if args.records:
        responses = request_logs.answer_redirected_requests(
            requests, catalog, _open_redirects_table(spark, args).read()
        )
    else:
        responses = request_logs.answer_detail_requests(requests, catalog)
    _print_json_rows(responses.orderBy("request_id"))


def similar(spark: SparkSession, args: Namespace) -> None:
    """Print the stored recommendations for each id with their match percentages, as JSON lines."""
    requests = _build_lookup_requests(spark, args, "similar")
    recommendations = _open_recommendations_table(spark, args).read_existing()
    _print_json_rows(
        request_logs.answer_similar_requests(requests, recommendations).orderBy(
            "request_id", "pos"
        )
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report, model or streaming query on a directory of input tables."""
    stream_options = {
        name: value
        for name in ("location", "interval")
        if (value := getattr(args, name))
    }
    result: DataFrame = discover_queries()[args.name](
        spark, args.inputs, **stream_options
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


COMMANDS: dict[Callable[[SparkSession, Namespace], None], list[str]] = {
    fetch: ["run", "feeds"],
    ingest: ["run", "catalog", "records", "feeds"],
    harvest: ["responses", "catalog", "records", "batch", "feeds"],
    resume: ["responses", "catalog", "records", "feeds"],
    merge: ["responses", "catalog", "records", "feeds"],
    recommend: ["catalog", "lists", "rules", "search"],
    refresh: [
        "responses",
        "catalog",
        "lists",
        "records",
        "batch",
        "feeds",
        "rules",
        "search",
    ],
    backfill: ["catalog", "lists", "rules"],
    index: ["catalog", "index", "rules"],
    repair: ["catalog", "lists", "records"],
    compact: ["catalog", "records", "feeds"],
    retire: ["responses", "catalog", "archive", "feeds"],
    dump: ["catalog", "documents"],
    load: ["documents", "catalog"],
    publish: ["catalog", "lists", "documents"],
    browse: ["catalog", "request"],
    suggest: ["catalog", "searches"],
    categories: ["catalog"],
    details: ["catalog", "redirects", "ids"],
    similar: ["lists", "ids"],
    query: ["query"],
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. The ``run`` attribute of the result is the selected command's handler."""
    parser = argparse.ArgumentParser(
        prog="courseshelf", description="Harvest, browse and recommend on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, groups in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__,
            help=inspect.getdoc(handler),
            description=inspect.getdoc(handler),
        )
        subparser.set_defaults(run=handler)
        for group in (
            [*groups, "storage"] if {"catalog", "lists"} & set(groups) else groups
        ):
            container = (
                subparser.add_mutually_exclusive_group(required=True)
                if group == "responses"
                else subparser
            )
            for flag, kwargs in ARGUMENTS[group].items():
                container.add_argument(flag, **kwargs)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a dedicated Spark session. Any error, such as a failed write, fails the process."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("courseshelf").setLevel(logging.INFO)
    with build_session() as spark:
        args.run(spark, args)


def _print_json_rows(rows: DataFrame) -> None:
    for line in rows.toJSON().toLocalIterator():
        print(line)


def _build_lookup_requests(
    spark: SparkSession, args: Namespace, route: str
) -> DataFrame:
    """Build one request row per command-line id, with ``request_id`` starting at 0."""
    requests = [
        (request_id, route, course_id) for request_id, course_id in enumerate(args.ids)
    ]
    return spark.createDataFrame(
        requests, "request_id bigint, route string, course_id string"
    )


def _stored(
    spark: SparkSession, args: Namespace, location: str, schema: StructType
) -> Table:
    column_mapping = DOCUMENT_NAMES if args.format == "mongodb" else {}
    return open_table(
        spark,
        location,
        schema,
        args.format,
        options=dict(args.option),
        stored_names=column_mapping,
    )


def _open_catalog_table(spark: SparkSession, args: Namespace) -> Table:
    return _stored(spark, args, args.catalog, CATALOG)


def _open_recommendations_table(spark: SparkSession, args: Namespace) -> Table:
    return _stored(spark, args, args.recommendations, RECOMMENDATIONS)


def _open_redirects_table(spark: SparkSession, args: Namespace) -> Table:
    return FileTable(spark, f"{args.records}/redirects", cataloging.REDIRECTS_SCHEMA)


def _open_rejected_pages_table(spark: SparkSession, args: Namespace) -> Table:
    return FileTable(spark, f"{args.records}/rejected_pages", REJECTED_RESPONSES)


def _open_landing_tables(spark: SparkSession, args: Namespace) -> tuple[Table, Table]:
    return FileTable(spark, f"{args.landing}/runs", HARVEST_RUNS), FileTable(
        spark, f"{args.landing}/pages", RESPONSES
    )


def _build_feeds(args: Namespace) -> tuple[CourseFeed, BookFeed]:
    return (
        replace(
            COURSES, endpoint=args.course_endpoint, link_base=args.course_link_base
        ),
        replace(BOOKS, endpoint=args.book_endpoint, link_base=args.book_link_base),
    )


def _load_harvest(spark: SparkSession, args: Namespace) -> Harvest:
    if args.inputs:
        return Harvest.recorded(Inputs(spark, args.inputs), _build_feeds(args))
    runs, landing = _open_landing_tables(spark, args)
    return Harvest(
        runs.read_existing(), args.subjects, landing.read(), _build_feeds(args)
    )


def _stop_words(args: Namespace) -> list[str]:
    return (
        args.stop_words.read_text(encoding="utf-8").split()
        if args.stop_words
        else english_stop_words()
    )


def _rules(args: Namespace) -> Rules:
    return Rules(args.neighbors, args.max_distance, args.break_ties)


def _build_hashing_scheme(args: Namespace) -> Hashing | None:
    scheme_factory = SEARCHES[args.search]
    return scheme_factory(args.seed) if scheme_factory else None
