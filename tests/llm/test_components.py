import random

import pytest

from readerpulse.llm import components


def smallest_reachable(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


@pytest.mark.parametrize(
    "links",
    [[(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 40)] + [(i, i + 100) for i in range(20)], [(random.Random(i).randrange(60), i) for i in range(40)]],
    ids=["chain", "star", "random"],
)
def test_components_match_a_plain_search(spark, monkeypatch, links):
    monkeypatch.setattr(components, "LAST_LINKS", 4)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted(smallest_reachable(a for a in links if a[0] != a[1]).items())


def test_no_links_have_no_components(spark):
    assert components.connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).collect() == []
