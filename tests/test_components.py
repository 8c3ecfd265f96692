"""Connected components of small graphs, against merging sets one edge at a time."""

from __future__ import annotations

import random

import pytest

from tidylake.operators.graph import component_links

_rnd = random.Random(1)
GRAPHS = {
    "no edges": [],
    "own loop": [(1, 1)],
    "star": [(0, i) for i in range(1, 50)],
    "hub with the largest id": [(500, i) for i in range(400)],
    "path": [(i + 1, i) for i in range(40)],
    "random": [(_rnd.randrange(900), _rnd.randrange(900)) for _ in range(600)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_every_vertex_finds_the_smallest_of_its_component(spark, name):
    want = {v: v for edge in GRAPHS[name] for v in edge}
    for edge in GRAPHS[name]:
        low, high = sorted(want[v] for v in edge)
        want = {v: low if c == high else c for v, c in want.items()}
    got = component_links(spark, spark.createDataFrame(GRAPHS[name], "src long, dst long")).collect()
    assert {r.id: r.component for r in got} == {v: c for v, c in want.items() if v != c}
    assert len(got) == len({r.id for r in got})
