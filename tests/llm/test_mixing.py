from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courseshelf.llm import mixing, queries
from courseshelf.llm.quotas import allocate_capped_targets, solve_min_cost_flow
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

PATTERNS = [("a",), ("a", "b"), ("b", "c"), ("a", "c")]


def test_excess_from_capped_sources_is_redistributed_iteratively():
    weights = {"a": 3, "b": 2, None: 1, "absent": 5}
    caps = {"a": 10, "b": 50, None: 500, "unweighted": 9}
    assert allocate_capped_targets(weights, caps, 120) == {
        "a": 10,
        "b": 50,
        None: 60,
        "unweighted": 0,
    }


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=4, max_size=4),
    st.lists(st.integers(0, 5), min_size=3, max_size=3),
)
def test_solver_finds_min_cost_max_flow(pattern_sizes, source_quotas):
    sizes = dict(zip(PATTERNS, pattern_sizes))
    quotas = Counter(dict(zip("abc", source_quotas)))

    def objective(flow):
        totals = [allocation.total() for allocation in flow]
        return sum(totals), -sum(
            word / size
            for words, size in zip(totals, pattern_sizes)
            for word in range(1, words + 1)
        )

    def enumerate_allocations(pattern):
        splits = product(range(2 * sizes[pattern] + 1), repeat=len(pattern))
        return [
            Counter(dict(zip(pattern, split)))
            for split in splits
            if sum(split) <= 2 * sizes[pattern]
        ]

    feasible = [[]]
    for pattern in PATTERNS:
        feasible = [
            [*flow, allocation]
            for flow in feasible
            for allocation in enumerate_allocations(pattern)
            if sum(flow, allocation) <= quotas
        ]
    solution = list(
        map(Counter, solve_min_cost_flow(sizes, quotas, max_epochs=2).values())
    )
    assert solution in feasible and objective(solution) == max(map(objective, feasible))


def test_multi_source_documents_are_assigned_to_minimize_repetition(spark):
    rows = [
        (n, generate_text(n, 10), [["web"], ["web"], ["books", "web", "web"]][n % 3])
        for n in range(300)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, sources array<string>"
    )
    mixed = (
        mixing.plan_mix(docs, {"web": 2, "books": 1}, sources="sources")
        .apply(docs)
        .collect()
    )
    assert sorted((row.doc_id, row.drawn_for, row.epoch) for row in mixed) == [
        (n, sources[0], 0) for n, _, sources in rows
    ]


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (n, generate_text(n, 1 + n % 20), ["hot", "hot", "b", None][n % 4])
        for n in range(400)
    ]
    rows += [
        rows[0],
        (None, "no id", "b"),
        (500, None, "b"),
        (501, "", "empty"),
        (502, generate_text(0, 50_000), "unweighted"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    )
    weights = {"hot": 1, "b": 2, None: 9, "empty": 1}
    mix, repartitioned_mix, reseeded_mix = (
        mixing.plan_mix(
            docs.repartition(num_partitions), weights, share=0.09, seed=seed
        )
        for num_partitions, seed in ((1, 0), (7, 0), (1, 1))
    )
    report = mix.report().collect()
    mixed = mix.apply(docs).collect()
    assert len(report) == len(rows)
    assert (
        sort_rows(report)
        == sort_rows(repartitioned_mix.report().collect())
        != sort_rows(reseeded_mix.report().collect())
    )
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in report for _ in row.drawn_for
    )
    for source, target in mix.targets.items():
        sampled_words = sum(
            len((row.text or "").split()) for row in mixed if row.source == source
        )
        assert sampled_words == pytest.approx(target, abs=11)
    assert mix.targets[None] == 2400 and mix.targets["b"] == pytest.approx(
        2 * mix.targets["hot"]
    )
    assert preserves_conflicting_columns(mixed)
    assert mixing.plan_mix(docs.limit(0), weights).report().collect() == []


def test_rejects_too_many_source_combinations(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 2)
    with pytest.raises(ValueError, match="combinations"):
        mixing.plan_mix(
            spark.range(3).selectExpr("id AS doc_id", "'a' AS text", "id AS source"), {}
        )


def test_source_mix_query_meets_targets_within_tolerance(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir).toPandas()
    assert (result.taken <= 2 * result["size"]).all()
    assert result.groupby("source", dropna=False).target.first().sum() == pytest.approx(
        1.5 * result["size"].sum()
    )
    for _, group in result.groupby("source", dropna=False):
        assert set(group.source_size) == {group["size"].sum()}
        assert group.taken.sum() == pytest.approx(
            group.target.iloc[0], abs=group["size"].max() / 2 + 1
        )
