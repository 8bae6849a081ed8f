import random

import pytest

from courseshelf.similarity import forests
from tests.helpers import connected_components, values


@pytest.mark.parametrize("portion", [40, forests.LINKS_PER_PORTION])
def test_finds_component_roots_across_edge_chunks(spark, monkeypatch, portion):
    monkeypatch.setattr(forests, "LINKS_PER_PORTION", portion)
    chain = [f"{'zéA'[n % 3]}{n}" for n in random.Random(5).sample(range(100), 100)]
    edges = [
        *(("a", *endpoints) for endpoints in zip(chain, chain[1:])),
        *(("b", "hub", f"b{n}") for n in range(90)),
    ]
    roots_df = forests.find_component_roots(
        spark.createDataFrame(edges * 2, "block string, one string, other string")
    )
    assert values(roots_df, "node", "root") == sorted(
        connected_components(edge[1:] for edge in edges).items()
    )
