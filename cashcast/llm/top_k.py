"""Exact top-k search by inner product with a bit-sliced index.

Every block of rows is stored vertically: one bitmap for each attribute and each of its leading bits. A query's
weights add these slices up with bitmap arithmetic, which gives the rows' scores as bitmaps again, up to a known
error from the bits left out. The k-th best score is then read off from the most significant slice downward. Rows
that the error could still lift to it are the boundary, and only their exact scores are computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.llm.vector_cells import cells, matrix, quantised, split_cell

#: Leading bits of each attribute that the index keeps.
SLICES = 6


class BitSlicedIndex:
    """Slices of a block of integer vectors, one bitmap of rows per attribute and bit."""

    def __init__(self, values: np.ndarray, slices: int = SLICES):
        self.values, self.rows = values, len(values)
        span = int(values.max() - values.min()) if values.size else 0
        self.shift = max(0, span.bit_length() - slices)
        coarse = values >> self.shift
        coarse -= coarse.min() if values.size else 0
        self.bits = max(1, int(coarse.max()).bit_length() if values.size else 1)
        padded = np.zeros((values.shape[1], self.bits, -(-self.rows // 64) * 64), dtype=np.uint8)
        for bit in range(self.bits):
            padded[:, bit, : self.rows] = (coarse.T >> bit) & 1
        slices_ = np.packbits(padded, axis=2, bitorder="little").view(np.uint64)
        # A negative weight times x is its size times the complement of x, but for a constant.
        self.signed = np.stack([slices_, ~slices_])
        self.all = np.packbits(np.arange(padded.shape[2]) < self.rows, bitorder="little").view(np.uint64)

    def scores(self, weights: np.ndarray) -> list[np.ndarray]:
        """Sum of weight times attribute for all rows, as bitmaps from the least significant bit up."""
        planes = self.signed[(weights < 0).astype(int), np.arange(len(weights))]
        sizes = np.abs(weights)
        levels = int(sizes.max(initial=0)).bit_length()
        chosen = [planes[(sizes >> level) & 1 == 1] for level in range(levels)]
        total, carried = [], []
        for place in range(levels + self.bits - 1 if levels else 0):
            column = [part[:, place - level] for level, part in enumerate(chosen) if 0 <= place - level < self.bits]
            bit, carried = add_bitmaps(np.concatenate(column + carried))
            total.append(bit)
        while carried:
            bit, carried = add_bitmaps(np.concatenate(carried))
            total.append(bit)
        return total

    def boundary(self, weights: np.ndarray, k: int, among: np.ndarray) -> np.ndarray:
        """Numbers of the rows in the bitmap ``among`` that can be one of its k best by exact score."""
        if int(np.bitwise_count(among).sum()) > k:
            total = self.scores(weights)
            error = ((1 << self.shift) - 1) * int(np.abs(weights).sum()) >> self.shift
            among = at_least(total, among, kth_largest(total, among, k) - error)
        return np.flatnonzero(np.unpackbits(among.view(np.uint8), bitorder="little"))

    def top(self, weights: np.ndarray, k: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and exact scores of the k best rows in ``among``, ties to the smaller row number."""
        rows = self.boundary(weights, k, among)
        exact = self.values[rows] @ weights
        best = np.argsort(-exact, kind="stable")[:k]
        return rows[best], exact[best]


def add_bitmaps(column: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal weight with full adders: the sum's bitmap, and the carries for the next weight."""
    carried = []
    if not len(column):
        return np.zeros(column.shape[1], column.dtype), carried
    while len(column) > 2:
        third = len(column) // 3
        a, b, c = column[:third], column[third : 2 * third], column[2 * third : 3 * third]
        odd = a ^ b
        carried.append((a & b) | (odd & c))
        column = np.concatenate([odd ^ c, column[3 * third :]])
    if len(column) == 2:
        carried.append(column[:1] & column[1:])
        column = column[:1] ^ column[1:]
    return column[0], carried


def kth_largest(total: list[np.ndarray], among: np.ndarray, k: int) -> int:
    """The k-th largest sum of the rows in ``among``, found from the most significant bitmap downward."""
    value = 0
    for place in reversed(range(len(total))):
        ones = among & total[place]
        count = int(np.bitwise_count(ones).sum())
        if count >= k:
            among, value = ones, value | 1 << place
        else:
            among, k = among & ~total[place], k - count
    return value


def at_least(total: list[np.ndarray], among: np.ndarray, bound: int) -> np.ndarray:
    """Bitmap of the rows in ``among`` whose sum is ``bound`` or more."""
    if bound <= 0:
        return among
    above = np.zeros_like(among)
    for place in reversed(range(len(total))):
        if bound >> place & 1:
            among = among & total[place]
        else:
            above |= among & total[place]
            among = among & ~total[place]
    return above | among


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, rows_per_cell: int = 1 << 14, queries_per_cell: int = 1 << 13
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both tables have vec_id and embedding; other columns are ignored. Returns (query_id, rank from 1, vec_id, score):
    the score is the inner product of the vectors in steps of 1/256, ties go to the smaller vec_id, and a row with the
    query's own id isn't a result. A query with fewer partners gets them all. Vectors meet only others of their length.
    Null ids, vectors that are null or hold null or non-finite components take no part, and rows
    with the same id count once, see :func:`quantised`. Empty tables give an empty result.
    """

    def best(table: pa.Table) -> pa.Table:
        rows, asked = split_cell(table)
        ids, found = rows.column("vec_id").to_numpy(), []
        if len(ids) and asked.num_rows:
            index = BitSlicedIndex(matrix(rows))
            for query, weights in zip(asked.column("vec_id").to_pylist(), matrix(asked)):
                among = index.all.copy()
                own = int(np.searchsorted(ids, query))
                if own < len(ids) and ids[own] == query:
                    among[own // 64] &= ~np.uint64(1 << own % 64)
                at, scores = index.top(weights, k, among)
                found.append((np.full(len(at), query), ids[at], scores))
        columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    met = cells(quantised(vectors), quantised(queries), rows_per_cell, queries_per_cell)
    found = met.applyInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
