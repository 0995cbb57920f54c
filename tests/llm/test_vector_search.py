"""Top-k search and hard-negative mining against plain numpy versions."""

from collections import defaultdict

import numpy as np
import pytest

from cashcast.llm import hard_negatives, top_k
from cashcast.llm.hard_negatives import ResidueMatrix, exact_products
from cashcast.llm.top_k import BitSlicedIndex

#: The last three columns have names that the operators also use inside.
VECTORS = "vec_id long, embedding array<double>, label string, steps int, width int, score string"
NAN, INF = float("nan"), float("inf")


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, 1, 2, "x") for i, v, label in rows], VECTORS)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors with ties, copies and unusable rows; one label has most of them."""
    rng = np.random.default_rng(3)
    values = rng.integers(-2, 3, (260, 6)) / 4 + rng.choice([0.0, 0.001], (260, 6))
    values[50:90] = values[7]
    found = [(int(i), v.tolist(), "a" if i % 3 else "b" if i % 2 else None) for i, v in zip(rng.permutation(260), values)]
    odd = [None, [None, 1.0], [NAN] * 6, [1.0, INF], [], [1.0, 2.0], [0.5, 0.25], [1e300, -1e300]]
    return found + [(1000 + 10 * i, v, "a") for i, v in enumerate(odd)] + [(None, [1.0, 2.0], "a")]


def usable(rows):
    """id -> (integer vector, label) of the rows that take part, without the one with huge components."""
    fine = {i: v for i, v, _ in rows if i is not None and v is not None and None not in v and np.isfinite(v).all() and i != 1070}
    labels = {i: label for i, _, label in rows}
    return {i: (np.floor(256 * np.array(v)).astype(np.int64), labels[i]) for i, v in fine.items()}


def ranked(scores):
    return sorted(scores, key=lambda x: (-x[1], x[0]))


@pytest.mark.parametrize("per_cell", [40, 1 << 14])
def test_top_inner_products(spark, rows, per_cell):
    asked = [r for r in rows if r[0] is not None and r[0] % 10 == 0]
    found = defaultdict(list)
    for r in top_k.top_inner_products(vectors(spark, rows), vectors(spark, asked), 4, per_cell, per_cell).orderBy("rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    known = usable(rows)
    for query, _, _ in asked:
        if query in known:
            q = known[query][0]
            wanted = ranked((i, int(v @ q)) for i, (v, _) in known.items() if i != query and len(v) == len(q))[:4]
            assert [f for f in found[query] if f[0] != 1070] == wanted[: len(found[query])] and len(found[query]) >= len(wanted)
    assert not {1000, 1010, 1020, 1030} & (set(found) | {i for f in found.values() for i, _ in f})


@pytest.mark.parametrize("per_cell", [40, 1 << 14])
def test_hard_negatives(spark, rows, per_cell):
    rows = [r for r in rows if r[0] != 1070]
    asked = [r for r in rows if r[0] is not None and r[0] % 5 == 0]
    found = hard_negatives.hard_negatives(vectors(spark, rows), vectors(spark, asked), 3, 4, 80, per_cell).collect()
    known = {i: x for i, x in usable(rows).items() if x[1] is not None}
    wanted = set()
    for anchor in known.keys() & {r[0] for r in asked}:
        q, own = known[anchor]
        scores = ranked((i, int(v @ q)) for i, (v, _) in known.items() if i != anchor and len(v) == len(q))
        for positive, best in [s for s in scores if known[s[0]][1] == own][:3]:
            fit = [s for s in scores if known[s[0]][1] != own and 80 * best <= 100 * s[1] <= 100 * best]
            wanted |= {(anchor, positive, n, i, best, score) for n, (i, score) in enumerate(fit[:4], 1)}
    assert len(found) == len(wanted) > 100 and {tuple(r) for r in found} == wanted


def test_repeated_and_no_rows(spark, rows):
    few = vectors(spark, rows[:30])
    once, twice = (sorted(map(tuple, top_k.top_inner_products(t, t).collect())) for t in (few, few.union(few)))
    assert once == twice
    none = few.limit(0)
    for a, b in ((none, none), (few, none), (none, few)):
        assert top_k.top_inner_products(a, b).collect() == [] == hard_negatives.hard_negatives(a, b).collect()


@pytest.mark.parametrize("size", [1, 3, 100, 1 << 20])
def test_bitmap_sums_and_residues_are_exact(size):
    rng = np.random.default_rng(size)
    for width in (0, 1, 7, 70):
        values, query = rng.integers(-size, size + 1, (200, width)), rng.integers(-size, size + 1, width)
        exact = values @ query
        index = BitSlicedIndex(values)
        at, scores = index.top(query, 5, index.all)
        best = np.argsort(-exact, kind="stable")[:5]
        assert at.tolist() == best.tolist() and scores.tolist() == exact[best].tolist()
        assert (exact_products(ResidueMatrix(query[None]), ResidueMatrix(values)) == exact).all()
