"""Load landed feed responses into the catalog."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from courseshelf.operators.pages import (
    BAD_RECORD,
    assign_ids,
    explode_records,
    get_latest_validated_pages,
    join_latest_responses,
    rejected_pages,
    extract_invalid_records,
    filter_valid_pages,
    validate_pages,
)
from courseshelf.operators.tasks import plan_tasks
from courseshelf.operators.works import compute_upserts
from courseshelf.schemas import INT, LONG, STRING, record
from courseshelf.scratch import cached, materialize, persist_with_metrics, stage
from courseshelf.sources.feeds import FEEDS, BookFeed, Feed, is_work_link
from courseshelf.sources.inputs import Inputs
from courseshelf.sources.tables import Table

log = logging.getLogger(__name__)

LOADED_RUNS_SCHEMA = record(run_id=LONG)
INVALID_RECORDS_SCHEMA = record(
    source_name=STRING, fetch_id=LONG, pos=INT, record=STRING
)


@dataclass(frozen=True)
class Harvest:
    """Harvest ``runs``, the book ``subjects`` they cover, and the ``responses`` landed for them."""

    runs: DataFrame
    subjects: list[str]
    responses: DataFrame
    feeds: Sequence[Feed] = FEEDS

    @classmethod
    def recorded(cls, inputs: Inputs, feeds: Sequence[Feed] = FEEDS) -> "Harvest":
        """Load the recorded harvest from a directory of input tables."""
        subjects = (
            inputs.subjects()
            if any(isinstance(feed, BookFeed) for feed in feeds)
            else []
        )
        return cls(
            inputs.table("harvest_runs"), subjects, inputs.responses(feeds), feeds
        )

    def tasks(self) -> DataFrame:
        """Return the page requests planned for the runs."""
        source_names = [feed.source_name for feed in self.feeds]
        return plan_tasks(self.runs, self.subjects).filter(
            col("source_name").isin(source_names)
        )

    def pages(self) -> DataFrame:
        """Return each task joined to its latest response, with the validation result."""
        return join_latest_responses(
            self.tasks(), validate_pages(self.responses, self.feeds)
        )

    def whole_pages(self) -> DataFrame:
        """Return the same rows as ``pages``, shuffling far less data when the entries are needed."""
        return get_latest_validated_pages(self.tasks(), self.responses, self.feeds)

    def entries(self) -> DataFrame:
        """Return one row per record on a valid page.

        A single invalid record causes its whole page to be rejected; see ``recover_rejected_entries``.
        """
        return explode_records(filter_valid_pages(self.pages()))


def ingest(harvest: Harvest, catalog: Table, quarantine: Table, batch_id: str) -> None:
    """Append all harvested records to ``catalog``, and the rejected pages to ``quarantine``.

    Records are not deduplicated: a new ``batch_id`` appends the same records again with new ids.
    Rerunning a ``batch_id`` that is already in the catalog is a no-op.
    """
    if catalog.has(batch_id):
        log.info("Batch %s is already in the catalog", batch_id)
        return
    with cached(harvest.pages().drop("records")) as pages:
        quarantine.append(rejected_pages(pages), batch_id)
        catalog.append(
            assign_ids(explode_records(filter_valid_pages(pages)), batch_id), batch_id
        )
        if log.isEnabledFor(logging.INFO):
            by_verdict = pages.groupBy(
                "source_name", coalesce("verdict", lit("missing"))
            )
            for row in sorted(
                by_verdict.agg(
                    count("*"), coalesce(F.sum("record_count"), lit(0))
                ).collect()
            ):
                log.info("Batch %s, %s, %s: %d pages with %d records", batch_id, *row)


def flag_new_entries(catalog: Table, batch_id: str) -> DataFrame:
    """Return the stored catalog with an ``is_new`` flag for entries that ``ingest`` appended under ``batch_id``."""
    return (
        catalog.read_labeled()
        .withColumn("is_new", col("write_label") == batch_id)
        .drop("write_label")
    )


def append_missing_entries(harvest: Harvest, catalog: Table) -> None:
    """Append the harvest's entries, skipping those already written by an earlier attempt."""
    catalog.append(
        assign_ids(harvest.entries()).join(
            catalog.read().select("id"), "id", "left_anti"
        )
    )


def load_pending_runs(harvest: Harvest, catalog: Table, loaded_runs: Table) -> None:
    """Append the entries of runs not yet in ``loaded_runs``, then mark those runs as loaded.

    Ids are derived from each record's source position, so a retry after a failure between the two
    writes does not create duplicates.
    """
    pending_runs, metrics = persist_with_metrics(
        harvest.runs.join(loaded_runs.read(), "run_id", "left_anti"), runs=count("*")
    )
    if metrics["runs"]:
        append_missing_entries(replace(harvest, runs=pending_runs), catalog)
        loaded_runs.append(pending_runs)
    log.info("Loaded %d runs", metrics["runs"])


def merge(harvest: Harvest, catalog: Table, quarantine: Table) -> DataFrame:
    """Upsert the harvest into ``catalog``, preserving the ids of existing works, and return the changed entries.

    Records whose link does not identify a work have no usable merge key and go to ``quarantine``.
    The merge is idempotent.
    """
    entries = stage(
        assign_ids(explode_records(filter_valid_pages(harvest.whole_pages())))
    )
    has_work_link = is_work_link(col("link"), harvest.feeds)
    quarantine.upsert(entries.filter(~has_work_link))
    changes, metrics = persist_with_metrics(
        compute_upserts(catalog.read(), entries.filter(has_work_link)),
        keep=stage,
        rows=count("*"),
    )
    if metrics["rows"]:
        catalog.upsert(changes)
    log.info("Inserted or changed %d entries", metrics["rows"])
    return changes


def recover_rejected_entries(harvest: Harvest, quarantine: Table) -> DataFrame:
    """Return the repaired entries of pages that were rejected for an invalid record.

    List elements that are not JSON objects cannot be repaired; ``quarantine`` is overwritten with them.
    """
    has_bad_record = col("verdict") == BAD_RECORD
    # Null out the records of all other pages to keep them out of the shuffle.
    pages = validate_pages(harvest.responses, harvest.feeds).withColumns(
        {name: when(has_bad_record, col(name)) for name in ("records", "entries")}
    )
    bad_record_pages = materialize(
        join_latest_responses(harvest.tasks(), pages).filter(has_bad_record)
    )
    quarantine.replace(extract_invalid_records(bad_record_pages))
    return explode_records(bad_record_pages)
