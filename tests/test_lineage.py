"""Base-model lineage and its graph search, against a search from each node."""

import random

import pytest

from starloom.operators.graph import find_rings, reachable_pairs
from starloom.plans.lineage import base_model_lineage

# Chains, a diamond, two rings joined by a path, a ring with a tail, and a link from a node to itself.
SHAPES = [
    [("b", "a"), ("c", "b"), ("d", "c")],
    [("b", "a"), ("c", "a"), ("d", "b"), ("d", "c")],
    [("a", "b"), ("b", "a"), ("b", "m"), ("m", "n"), ("n", "x"), ("x", "y"), ("y", "z"), ("z", "x")],
    [("c", "b"), ("b", "a"), ("a", "c"), ("t", "c"), ("a", "r"), ("r", "r")],
]


def _reached(links):
    ahead = {}
    for source, target in links:
        if source != target:
            ahead.setdefault(source, set()).add(target)
    found = {}
    for start in ahead:
        todo, seen = list(ahead[start]), set()
        while todo:
            node = todo.pop()
            if node not in seen:
                seen.add(node)
                todo += ahead.get(node, ())
        found[start] = seen
    return found


@pytest.mark.parametrize("links", SHAPES)
def test_rings(spark, links):
    reached = _reached(links)
    rings = {node: min({node} | {other for other in seen if node in reached.get(other, ())}) for node, seen in reached.items() if node in seen}
    assert dict(map(tuple, find_rings(spark.createDataFrame(links, "source string, target string")).collect())) == rings


def test_pairs_of_a_diamond(spark):
    pairs = reachable_pairs(spark.createDataFrame(SHAPES[1], "source string, target string")).collect()
    assert sorted(map(tuple, pairs)) == [("b", "a"), ("c", "a"), ("d", "a"), ("d", "b"), ("d", "c")]


def _lineage(spark, staged, cards):
    tagged = spark.createDataFrame(staged, "model_id string, downloads_count long, tags_raw array<string>")
    return {row[0]: tuple(row[1:]) for row in base_model_lineage(tagged, spark.createDataFrame(cards, "model_id string, base_models array<string>")).collect()}


def test_counts_equal_a_search_from_each_model(spark):
    rng = random.Random(11)
    names = [f"m{number}" for number in range(60)]
    staged = [(name, rng.randrange(1, 999), [f"base_model:{rng.choice(names)}", "other"] if rng.random() < 0.8 else None) for name in names[:40]]
    cards = [(name, [rng.choice(names + ["gone"]) for _ in range(rng.randrange(3))]) for name in names if rng.random() < 0.7]
    links = {(name, tag[11:]) for name, _, tags in staged for tag in tags or () if tag.startswith("base_model:")} | {(name, base) for name, bases in cards for base in bases}
    links = {(source, target) for source, target in links if source != target}
    downloads, reached = {name: count for name, count, _ in staged}, _reached(links)
    expected = {}
    for base in {target for _, target in links}:
        derived = [name for name in downloads if name != base and base in reached.get(name, ())]
        if derived:
            direct = sum(target == base and source in downloads for source, target in links)
            expected[base] = direct, len(derived), sum(map(downloads.get, derived)), base not in reached
    assert any(name in seen for name, seen in reached.items())
    assert _lineage(spark, staged, cards) == expected


def test_names_that_are_no_bases(spark):
    staged = [("a", 5, ["base_model:", "base_model:a", None, "base_model:Root", "base_model:Root"]), ("b", 7, None)]
    cards = [("a", [None, "", "Root"]), ("b", ["unstaged"]), ("unstaged", ["Root"]), ("x", ["nobody staged"]), ("y", None)]
    assert _lineage(spark, staged, cards) == {"Root": (1, 2, 12, True), "unstaged": (1, 1, 7, False)}
    assert _lineage(spark, [], []) == {}
