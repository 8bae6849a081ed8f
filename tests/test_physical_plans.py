"""Test the physical plan properties that the queries need to scale to large inputs."""

import re
from courseshelf.plans import browse, features, harvest, recommend
from tests.helpers import get_physical_plan, settings


def test_facet_values_uses_single_scan_with_column_pruning(spark, sample_dir):
    scans = re.findall(
        r"ReadSchema: (\S+)", get_physical_plan(browse.facet_values(spark, sample_dir))
    )
    assert scans == ["struct<language:string,level:string,source_name:string>"]


def test_fetch_latency_prunes_body_column(spark, sample_dir):
    assert "body" not in get_physical_plan(
        harvest.approx_fetch_latency(spark, sample_dir)
    )


def test_book_feed_parses_json_once_in_jvm_and_deduplicates_retries_before_shuffle(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_physical_plan(harvest.harvest_book_feed(spark, sample_dir))
    assert plan.count("parseJson") == 1
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "Python" not in plan and "Arrow" not in plan


def test_course_terms_lowercases_once_and_counts_terms_without_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(features.course_terms(spark, sample_dir))
    assert plan.count("lower(") == 1 and "hashpartitioning" not in plan


def test_search_pair_and_task_queries_use_equi_joins(spark, awkward_dir):
    for query in (
        browse.search_titles,
        recommend.similar_pairs,
        harvest.plan_harvest_tasks,
    ):
        assert not re.search(
            "Cartesian|NestedLoop", get_physical_plan(query(spark, awkward_dir))
        )
