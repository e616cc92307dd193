"""Vector search and vector codes, against brute force on small rows."""

from hashlib import sha256

import numpy as np
import pytest

from starloom.llm.neighbours import nearest_neighbours, usable_vectors
from starloom.llm.vector_codes import code_report


def _nearest(rows, k):
    """Brute force over {id: vector}: (query_id, rank, vec_id, score)."""
    out = []
    for query, asked in rows.items():
        scored = sorted((-float(np.dot(asked, vector)), other) for other, vector in rows.items() if other != query and len(vector) == len(asked))
        out += [(query, rank + 1, other, -score) for rank, (score, other) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [2000, 150])
def test_factor_one_finds_exactly_the_nearest(spark, shard_rows):
    # Small whole numbers give many ties and repeated vectors of unequal length.
    values = np.random.default_rng(5).integers(-2, 3, (600, 3)).astype(float)
    rows = {int(number): vector.tolist() for number, vector in enumerate(values) if vector.any()}
    vectors = usable_vectors(spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>"), "vec_id", "embedding")
    found = nearest_neighbours(vectors, vectors, k=7, factor=1, shard_rows=shard_rows, block_queries=100)
    assert sorted(map(tuple, found.collect())) == _nearest(rows, 7)


def test_relaxed_search_finds_most(spark):
    values = np.random.default_rng(6).normal(size=(3000, 48)).astype("float32")
    rows = dict(enumerate(values.tolist()))
    vectors = usable_vectors(spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>"), "vec_id", "embedding")
    found = nearest_neighbours(vectors, vectors.where("id % 20 = 0"), k=20).collect()
    dots = values[::20].astype(float) @ values.astype(float).T
    dots[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    true = {(20 * query, int(other)) for query, best in enumerate(np.argsort(-dots, axis=1)[:, :20]) for other in best}
    assert len(found) == 150 * 20
    assert len(true & {(row.query_id, row.vec_id) for row in found}) >= 0.95 * len(true)


def test_odd_vectors_take_no_part(spark):
    rows = [(20, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (None, [9.0, 9.0]), (8, [1.0, 0.0, 5.0]), (9, [-1.0, 0.0])]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, shard string")
    vectors = usable_vectors(table, "vec_id", "embedding")
    found = nearest_neighbours(vectors, vectors.where("id = 20"))
    assert [tuple(row) for row in found.orderBy("rank").collect()] == [(20, 1, 1, 2.0), (20, 2, 9, -1.0)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).collect() == []


def _coded(rows, entries=64, rounds=2):
    """Brute force over (vec_id, vector, label): {vec_id: (code, error)} and the codebooks, in Python integers."""
    scaled = {number: [int(np.floor(256 * x)) for x in vector] for number, vector, _ in rows}
    width = len(rows[0][1]) // 16
    cut = {number: [vector[at : at + width] for at in range(0, 16 * width, width)] for number, vector in scaled.items()}
    books = [[cut[number][part] for number in sorted(cut)[:entries]] for part in range(16)]

    def assign():
        return {
            number: [min((sum((a - b) ** 2 for a, b in zip(piece, entry)), at) for at, entry in enumerate(book)) for piece, book in zip(pieces, books)]
            for number, pieces in cut.items()
        }

    for _ in range(rounds):
        found = assign()
        for part, book in enumerate(books):
            for at in range(len(book)):
                held = [cut[number][part] for number in cut if found[number][part][1] == at]
                if held:
                    book[at] = [sum(column) // len(held) for column in zip(*held)]
    return {number: ("".join(f"{at:02x}" for _, at in pieces), sum(error for error, _ in pieces)) for number, pieces in assign().items()}, books


@pytest.mark.parametrize("spread", [0.01, 0.3])
def test_codes_equal_plain_k_means(spark, spread):
    # The narrow spread leaves a few distinct whole numbers, and so many ties and repeated entries.
    rng = np.random.default_rng(8)
    rows = [(int(number), rng.normal(0, spread, 32).tolist(), int(number) % 3 or None) for number in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    report = {row.vec_id: row for row in code_report(table).collect()}
    expected, books = _coded(rows)
    assert {number: (row.code, row.error) for number, row in report.items()} == expected
    for number, _, label in rows:
        assert report[number].label_error == sum(expected[other][1] for other, _, own in rows if own == label)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {row.codebooks_sha256 for row in report.values()} == {sha256(text.encode()).hexdigest()}


def test_codes_of_odd_vectors(spark):
    good = [0.5] * 16
    rows = [(1, good, 1), (1, good, 1), (None, [-0.5] * 16, None), (2, None, 1), (3, [None] * 16, 1), (4, [float("inf")] * 16, 1), (5, [], 1), (6, [1.0] * 32, 1)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, code string")
    found = sorted((row.vec_id or 0, row.code, row.error, row.label_error) for row in code_report(table).collect())
    assert found == [(0, "02" * 16, 0, 0), (1, "00" * 16, 0, 0), (1, "00" * 16, 0, 0)]
    assert code_report(table.limit(0)).collect() == []
