"""Vector codes against a plain k-means over whole numbers."""

import math
import random

import numpy as np
import pytest

from adlens.llm.vector_codes import encode_vectors, label_errors, nearest_entries


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = -(-max(len(v) for _, v in kept) // parts)
    cut = [(i, [[*v, *[0] * (parts * width)][p * width:(p + 1) * width] for p in range(parts)]) for i, v in kept]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = [[] for _ in book]
            for _, v in cut:
                groups[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut}
    return {i: (bytes(j for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("count,entries,spread", [(300, 16, 0.3), (300, 4, 0.02), (10, 16, 0.5), (1, 3, 0.1)])
def test_codes_equal_a_plain_search(spark, count, entries, spread):
    rng = random.Random(count)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(5)]
    rows = [(i, [rng.gauss(c, spread) for c in rng.choice(centres)]) for i in range(count)]
    # Made-up odd rows: copies, ties, missing and non-finite components, a missing vector.
    rows += [(1000 + i, list(rows[0][1])) for i in range(20)] + [(2000 + i, [0.5 * (i % 2)] * 12) for i in range(6)]
    rows += [(3000, [math.nan] * 12), (3001, [1.0] * 11 + [None]), (3002, None), (3003, [math.inf] + [0.0] * 11)]
    table = spark.createDataFrame([(i, v, "a", "b") for i, v in rows], "vec_id long, embedding array<double>, label string, codes string")
    codes, books = encode_vectors(table.repartition(3), parts=4, entries=entries)
    expected, plain_books = plain_codes(rows, 4, entries, 6)
    assert books.entries.tolist() == plain_books
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == expected
    assert [tuple(r) for r in label_errors(codes).collect()] == [("a", sum(e for _, e in expected.values()))]


def test_balls_leave_out_no_nearer_entry():
    rng = np.random.default_rng(1)
    for spread in (3, 50, 1000):
        x, entries = rng.integers(-spread, spread, (400, 3)), rng.integers(-spread, spread, (9, 3))
        all_distances = ((x[:, None] - entries[None]) ** 2).sum(2)
        everything = np.ones(9, dtype=bool)
        best, distance = nearest_entries(x, np.zeros(400, dtype=np.int64), entries, everything)
        assert (best == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()
        shifted = entries.copy()
        shifted[4] += 1
        best, _ = nearest_entries(x, best, shifted, np.arange(9) == 4)
        assert (best == ((x[:, None] - shifted[None]) ** 2).sum(2).argmin(1)).all()


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = encode_vectors(spark.createDataFrame([], schema))
    assert codes.collect() == [] and books.text() == ""
    # Unequal lengths, a missing ID, a repeated row and a component too large for its whole number.
    rows = [(2, [1.0, 2.0, 3.0], None), (2, [1.0, 2.0, 3.0], None), (None, [1.0], 1), (1, [], 1), (3, [1e30, 0.0], 1)]
    codes, books = encode_vectors(spark.createDataFrame(rows, schema), parts=2, entries=16)
    assert books.entries.shape == (2, 5, 2)
    assert sorted((str(r[0]), r[3]) for r in codes.collect()) == [("1", 0), ("2", 0), ("2", 0), ("3", 0), ("None", 0)]
