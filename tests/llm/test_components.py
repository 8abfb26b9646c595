"""Components of small graphs against a plain search."""

from __future__ import annotations

import random

from harvestpanel.llm.components import components


def plain(edges: list[tuple[int, int]]) -> dict[int, int]:
    root = {x: x for edge in edges if edge[0] != edge[1] for x in edge}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(12)]
    star = [(100, 101 + i) for i in range(20)] + [(130, 115)]
    loose = [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    for edges in ([], [(1, 1)], [*chain, *star, *loose, (7, 7), (5, 4), (5, 4)]):
        found = {row.node: row.root for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
        assert found == plain(edges)


def test_later_steps_do_not_repeat_the_joins_of_all_rounds(spark, capsys):
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)], "a long, b long")
    components(edges).explain()
    assert "Join" not in capsys.readouterr().out
