import random

import pytest

from marketpanel.llm.components import LINK_SCHEMA, connected_components
from tests.llm.corpus import reference_connected_components


@pytest.mark.parametrize("links_per_task", [400, 10**6])
def test_handles_chains_hubs_and_duplicate_edges(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, leaf) for leaf in range(100, 600)]
        + [(7, 7)] * 50
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, LINK_SCHEMA), links_per_task
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
