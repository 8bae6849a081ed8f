"""Catalog maintenance jobs: deduplication, archiving of withdrawn works, and document import and export."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from courseshelf.jobs.harvesting import Harvest
from courseshelf.operators.skew import salted_join
from courseshelf.operators.stored_lists import course_documents
from courseshelf.operators.withdrawals import RETIRED, classify_entries
from courseshelf.operators.works import find_survivors
from courseshelf.schemas import CATALOG, STRING, record
from courseshelf.scratch import materialize, persist_with_metrics, stage
from courseshelf.sources.feeds import FEEDS, Feed
from courseshelf.sources.tables import DOCUMENT_NAMES, FileTable, Table, open_table

log = logging.getLogger(__name__)

REDIRECTS_SCHEMA = record(id=STRING, kept_id=STRING)


def compact(
    catalog: DataFrame,
    output_table: Table,
    redirects: Table,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Deduplicate to the latest entry per work, redirect the removed ids to it, and return each entry's outcome.

    Existing redirects are updated when their target is removed. All redirects are written before
    the compacted catalog, so every id remains resolvable throughout.
    """
    outcomes = materialize(find_survivors(catalog, feeds))
    new_redirects = outcomes.filter("NOT is_kept").select("id", "kept_id")
    existing_redirects = redirects.read().toDF("id", "target")
    updated_redirects = salted_join(
        existing_redirects,
        new_redirects.toDF("target", "kept_id"),
        ["target"],
        spread_by="id",
    )
    redirects.upsert(new_redirects.unionByName(updated_redirects.drop("target")))
    output_table.replace(catalog.join(outcomes.filter("is_kept"), "id", "left_semi"))
    return outcomes


def retire(harvest: Harvest, catalog: Table, archive: Table) -> DataFrame:
    """Move entries whose works are no longer listed by the feeds to ``archive``, and return each entry's outcome.

    The archive is written first and already archived ids are skipped, so an interrupted job is safe to rerun.
    If there is nothing to retire, neither table is modified.
    """
    is_retired = col("action") == RETIRED
    classified = classify_entries(
        catalog.read(), harvest.runs, harvest.tasks(), harvest.responses, harvest.feeds
    )
    outcomes, metrics = persist_with_metrics(
        classified, keep=stage, retired=count_if(is_retired)
    )
    if metrics["retired"]:
        retired_ids = outcomes.filter(is_retired).select("id")
        unarchived_ids = retired_ids.join(
            archive.read().select("id"), "id", "left_anti"
        )
        archive.append(catalog.read().join(unarchived_ids, "id", "left_semi"))
        catalog.replace(catalog.read().join(retired_ids, "id", "left_anti"))
    log.info("Retired %d entries", metrics["retired"])
    return outcomes


def open_catalog_document_table(
    spark: SparkSession, location: str, format: str = "json", **kwargs
) -> Table:
    """Open the catalog in document-store format: keyed by ``_id``, with null fields omitted."""
    return open_table(
        spark, location, CATALOG, format, stored_names=DOCUMENT_NAMES, **kwargs
    )


def publish(catalog: DataFrame, recommendations: DataFrame, location: str) -> Table:
    """Overwrite the table at ``location`` with one JSON document per entry, including its recommendations."""
    documents = course_documents(catalog, recommendations)
    output_table = FileTable(
        catalog.sparkSession, location, documents.schema.toNullable(), format="json"
    )
    output_table.replace(documents)
    return output_table
