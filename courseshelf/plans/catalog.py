"""Queries that export, load, merge, compact and profile the stored catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from courseshelf.jobs.cataloging import (
    REDIRECTS_SCHEMA,
    open_catalog_document_table,
    compact,
    retire,
)
from courseshelf.jobs.harvesting import Harvest, merge
from courseshelf.operators import catalog_reports
from courseshelf.operators.works import build_version_history
from courseshelf.schemas import CATALOG, ENTRY_COLUMNS
from courseshelf.scratch import create_scratch_folder
from courseshelf.sources.inputs import Inputs
from courseshelf.sources.tables import copy_to_scratch_table, create_scratch_table


def catalog_dump_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after a lossless round trip through JSON documents."""
    documents = open_catalog_document_table(
        spark, create_scratch_folder(spark, "documents")
    )
    catalog = create_scratch_table(spark, "catalog", CATALOG)
    documents.replace(Inputs(spark, data_dir).catalog())
    catalog.replace(documents.read())
    return catalog.read()


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all harvests into the catalog and return each entry with its merge ``action``."""
    inputs = Inputs(spark, data_dir)
    catalog = copy_to_scratch_table(inputs.catalog(), "catalog")
    changes = merge(
        Harvest.recorded(inputs),
        catalog,
        create_scratch_table(spark, "quarantine", CATALOG),
    )
    merged = (
        catalog.read()
        .join(changes.select("id", "action"), "id", "left")
        .fillna({"action": "kept"})
    )
    stored_id = when(col("action") != "inserted", col("id")).alias("stored_id")
    return merged.select(stored_id, "action", *ENTRY_COLUMNS)


def compact_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated catalog and return the mapping from each entry to its surviving entry."""
    compacted = create_scratch_table(spark, "catalog", CATALOG)
    redirects = create_scratch_table(spark, "redirects", REDIRECTS_SCHEMA)
    return compact(Inputs(spark, data_dir).catalog(), compacted, redirects)


def retire_withdrawn_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive works missing from complete listings and classify each entry as listed, retired or unchecked."""
    inputs = Inputs(spark, data_dir)
    catalog = copy_to_scratch_table(inputs.catalog(), "catalog")
    archive = create_scratch_table(spark, "archive", CATALOG)
    return retire(Harvest.recorded(inputs), catalog, archive)


def course_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's version history, with the validity period of each version."""
    return build_version_history(Inputs(spark, data_dir).catalog())


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries with missing or placeholder values per source and category."""
    return catalog_reports.report_completeness(Inputs(spark, data_dir).catalog())


def approx_catalog_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct works and titles per category, per source and overall."""
    return catalog_reports.estimate_cardinality(Inputs(spark, data_dir).catalog())


def subject_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books shared by each pair of subjects, to identify subjects that harvest the same works."""
    return catalog_reports.book_category_overlap(Inputs(spark, data_dir).catalog())
