"""Hard negatives for contrastive training, from exact scores by a residue-number-system matrix product.

Scores are integer inner products of quantised vectors. Float32 matrix products are fast but exact only up to 2^24,
so the matrices are reduced modulo several small primes, multiplied once per prime, and the signed scores put
together again from the residues by Chinese remaindering. Two passes follow: the first finds each anchor's best rows
of its own label, the second the best rows of other labels within a window below each of those.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.llm.vector_cells import cells, matrix, quantised, split_cell
from cashcast.storage import cut_lineage

#: The largest primes below 1024. Together they tell apart all scores up to 2^58 in size.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)

#: Components multiplied at once: 64 products of residues of up to 510 in size stay below 2^24.
COMPONENTS = 64

#: Scores held at once while a cell is searched.
SCORES_AT_ONCE = 1 << 18


class ResidueMatrix:
    """A matrix of integers as float32 residues, one matrix per prime, made when first needed."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.most = int(np.abs(values).max(initial=0))
        self._by_prime: dict[int, np.ndarray] = {}

    def modulo(self, prime: int) -> np.ndarray:
        """Residues between -prime/2 and prime/2."""
        if prime not in self._by_prime:
            half = prime // 2
            self._by_prime[prime] = ((self.values + half) % prime - half).astype(np.float32)
        return self._by_prime[prime]


def exact_products(left: ResidueMatrix, right: ResidueMatrix) -> np.ndarray:
    """Inner products of all rows of ``left`` with all rows of ``right`` as 64-bit integers."""
    width = left.values.shape[1]
    most = 2 * width * left.most * right.most
    digits: list[tuple[int, np.ndarray]] = []
    total, product = np.zeros((len(left.values), len(right.values)), dtype=np.int64), 1
    for prime in PRIMES:
        a, b = left.modulo(prime), right.modulo(prime)
        digit = np.zeros(total.shape, dtype=np.int32)
        for start in range(0, width, COMPONENTS):
            digit = _modulo(digit + (a[:, start : start + COMPONENTS] @ b[:, start : start + COMPONENTS].T).astype(np.int32), prime)
        # Mixed radix: taking off the digits of earlier primes leaves how often their product must be added.
        for earlier, known in digits:
            digit = _modulo((digit - known) * np.int32(pow(earlier, -1, prime)), prime)
        digits.append((prime, digit))
        total += digit * np.int64(product)
        product *= prime
        if product > most:
            break
    return np.where(total > product // 2, total - product, total)


def _modulo(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainder from 0 up; dividing by a constant is far faster than numpy's own remainder."""
    return values - values // np.int32(prime) * np.int32(prime)


def _scored(rows: pa.Table, anchors: pa.Table):
    """For every anchor: its position, and its scores with all rows; nothing if there are none."""
    if not rows.num_rows or not anchors.num_rows:
        return
    right = ResidueMatrix(matrix(rows))
    left = matrix(anchors)
    step = max(1, SCORES_AT_ONCE // max(1, rows.num_rows))
    for start in range(0, len(left), step):
        for at, scores in enumerate(exact_products(ResidueMatrix(left[start : start + step]), right), start):
            yield at, scores


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _best(found: DataFrame, keys: list[str], score: str, row: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def nearest_positives(rows: DataFrame, anchors: DataFrame, most: int, per_cell: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score): each anchor's ``most`` best other rows of its label."""

    def best(table: pa.Table) -> pa.Table:
        others, asked = split_cell(table)
        ids, anchor_ids, found = others.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy(), []
        for at, scores in _scored(others, asked):
            top = np.argsort(-scores, kind="stable")[: most + 1]
            top = top[ids[top] != anchor_ids[at]][:most]
            found.append((np.full(len(top), anchor_ids[at]), ids[top], scores[top]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    met = cells(rows, anchors, per_cell, per_cell, "label")
    found = met.applyInArrow(best, "anchor_id long, positive_id long, positive_score long")
    return _best(found, ["anchor_id"], "positive_score", "positive_id", most).drop("rank")


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, per_cell: int = 1 << 14
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` hardest rows of other labels.

    Both tables have vec_id, embedding and label; other columns are ignored. A negative's score lies between
    ``least_percent`` of the positive's score and that score. Higher scores come first, ties go to the smaller vec_id. Returns
    (anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score); a pair without negatives in
    its window has no row, and so has every positive with a score below zero. Vectors meet only others of their length. Rows with a null id, label or vector, or with a null or
    non-finite component, take no part, and rows with the same id count once, see :func:`quantised`. Empty tables
    give an empty result.
    """
    common = math.gcd(least_percent, 100)
    part, whole = least_percent // common, 100 // common
    rows, asked = (quantised(table.filter("label is not null"), "label") for table in (vectors, anchors))
    pairs = cut_lineage(nearest_positives(rows, asked, positives, per_cell), "positives")
    windows = pairs.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )

    def within(table: pa.Table) -> pa.Table:
        others, asked = split_cell(table)
        ids, labels, found = others.column("vec_id").to_numpy(), others.column("label").to_numpy(), []
        anchor_ids, own_labels = asked.column("vec_id").to_numpy(), asked.column("label").to_numpy()
        for at, scores in _scored(others, asked):
            wanted, limits = (np.array(asked.column(name)[at].as_py()) for name in ("positive_ids", "positive_scores"))
            near = np.flatnonzero((scores <= limits.max()) & (whole * scores >= part * limits.min()) & (labels != own_labels[at]))
            near = near[np.argsort(-scores[near], kind="stable")]
            falling = -scores[near]
            first = np.searchsorted(falling, -limits)
            last = np.searchsorted(whole * falling, -part * limits, side="right")
            for positive, limit, start, stop in zip(wanted, limits, first, np.minimum(last, first + negatives)):
                chosen = near[start:stop]
                same = np.ones(len(chosen), dtype=np.int64)
                found.append((anchor_ids[at] * same, positive * same, ids[chosen], limit * same, scores[chosen]))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    met = cells(rows, asked.join(windows, "vec_id"), per_cell, per_cell)
    columns = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    best = _best(met.applyInArrow(within, columns), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
