import random

import pytest

from courseshelf.operators import graph
from courseshelf.plans.stored_lists import recommendation_pagerank, recommendation_reach
from tests.helpers import (
    assert_same_rows,
    connected_components,
    entry,
    hex_id,
    run_sql,
    get_reference_sql,
    values,
    write_tables,
)


def test_connected_components_with_long_chain_hub_and_isolated_pairs(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(400, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    expected = {
        node: root for node, root in connected_components(edges).items() if node != root
    }
    assert dict(values(components_df, "node", "root")) == expected


@pytest.mark.parametrize("query", [recommendation_pagerank, recommendation_reach])
def test_graph_queries_match_sql_with_skewed_hub_and_chain(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(graph, "EDGES_PER_LANE", 3)
    adjacency = {0: range(1, 20), **{n: [n + 1, 0] for n in range(19, 45)}}
    recommendations = [
        {"id": hex_id(n), "neighbors": [{"link": entry(m)["link"]} for m in neighbors]}
        for n, neighbors in adjacency.items()
    ]
    catalog = [entry(n, category=None if n else "maps") for n in range(50)]
    input_dir = write_tables(
        tmp_path, courses=catalog, stored_recommendations=recommendations
    )
    assert_same_rows(
        query(spark, input_dir), run_sql(input_dir, get_reference_sql(query))
    )
