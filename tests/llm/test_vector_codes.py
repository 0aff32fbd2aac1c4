"""Vector codes against a plain version in Python's integers."""

import math

import numpy as np
import pytest

from dockyard.llm.vector_codes import compress, exact_product


def plain(vectors, parts, entries, rounds, scale):
    rows = [[math.floor(scale * x) for x in v] for v in vectors]
    step = len(rows[0]) // parts
    cut = lambda v, p: v[p * step:(p + 1) * step]
    books = [[cut(v, p) for v in rows[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        chosen = [[nearest(v, p) for p in range(parts)] for v in rows]
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut(v, p) for v, c in zip(rows, chosen) if c[p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    codes = [[nearest(v, p) for p in range(parts)] for v in rows]
    return books, [("".join(f"{c:02x}" for c in code), sum(far(cut(v, p), books[p][c]) for p, c in enumerate(code)))
                   for v, code in zip(rows, codes)]


@pytest.mark.parametrize("size", [1.0, 10_000.0])
def test_codes_equal_plain_integers(spark, size):
    rng = np.random.default_rng(2)
    vectors = (size * rng.normal(size=(200, 8)).round(1)).tolist() + [[0.5] * 8] * 30
    odd = [None, [], [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("-inf")] * 8]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    codes, books = compress(frame.repartition(5), parts=4, entries=6, rounds=3, scale=4096)
    want_books, want = plain(vectors, 4, 6, 3, 4096)
    assert books.tolist() == want_books
    assert [(r.code, r.error) for r in codes.orderBy("vec_id").collect()] == want


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-(1 << 29), 1 << 29, (20, 6)), rng.integers(-(1 << 29), 1 << 29, (6, 10))
    assert (exact_product(a, b).astype(object) == a.astype(object) @ b.astype(object)).all()


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert compress(spark.createDataFrame([(1, None, 1)], schema)).codes.count() == 0
    two = compress(spark.createDataFrame([(1, [0.5, 1.0], 1), (2, [0.5], None)], schema)).codes.orderBy("vec_id").collect()
    assert [(r.code, r.error) for r in two] == [("00" * 8, 0), ("00" + "01" + "00" * 6, 0)]
    with pytest.raises(ValueError):
        compress(spark.createDataFrame([(1, [1e30], 1)], schema))
