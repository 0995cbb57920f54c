"""Pack documents into sequences of a fixed number of tokens by fitting patterns to the length histogram.

The histogram of piece lengths has one entry per possible length, whatever
the corpus size, so the plan is made from it alone: patterns of up to three
lengths that fill a sequence are enumerated on coarse lengths, their repeat
counts fitted by non-negative least squares and rounded, and what is left is
packed best-fit. Each piece then finds its place from its length and its
number among pieces of that length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.llm.tokens import PieceTokenizer
from cashcast.storage import cut_lineage

SEQUENCE = 4096
END_ID = 1
COARSE = 128
TEXTS_AT_ONCE = 500


def nonnegative_least_squares(matrix: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """x >= 0 that brings ``matrix @ x`` closest to ``wanted``, by the active-set method."""
    count = matrix.shape[1]
    used = np.zeros(count, dtype=bool)
    x = np.zeros(count)
    for _ in range(3 * matrix.shape[0]):
        gain = matrix.T @ (wanted - matrix @ x)
        gain[used] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(wanted).max())):
            break
        used[best] = True
        while True:
            fit = np.zeros(count)
            fit[used] = np.linalg.lstsq(matrix[:, used], wanted, rcond=None)[0]
            low = used & (fit <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - fit[low], 1e-300))
            x += step * (fit - x)
            used &= x > 1e-12
            x[~used] = 0
        x = fit
    return x


def coarse_patterns(units: int) -> list[tuple[int, ...]]:
    """All choices of up to three positive whole numbers, largest first, that add up to ``units``."""
    pairs = [(a, units - a) for a in range(-(-units // 2), units)]
    triples = [(a, b, units - a - b) for a in range(1, units) for b in range(1, a + 1) if 0 < units - a - b <= b]
    return [(units,), *pairs, *triples]


def pack_histogram(histogram: np.ndarray, sequence: int = SEQUENCE, coarse: int = COARSE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths, repeats) that hold every piece of the histogram; ``histogram[n]`` counts pieces of length n."""
    left = histogram.astype(np.int64).copy()
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    spaces: list[int] = []
    done: list[tuple[tuple[int, ...], int]] = []

    def put(lengths: tuple[int, ...], repeats: int) -> None:
        space = sequence - sum(lengths)
        if not space:
            done.append((lengths, repeats))
            return
        if space not in open_packs:
            bisect.insort(spaces, space)
            open_packs[space] = []
        open_packs[space].append((lengths, repeats))

    units = min(coarse, sequence)
    unit = -(-sequence // units)
    upper = -(-np.arange(len(left)) // unit)
    patterns = coarse_patterns(-(-sequence // unit))
    matrix = np.zeros((max(p[0] for p in patterns), len(patterns)))
    for column, pattern in enumerate(patterns):
        for size in pattern:
            matrix[size - 1, column] += 1
    wanted = np.bincount(upper, weights=left, minlength=len(matrix) + 1)[1:]
    repeats = np.floor(nonnegative_least_squares(matrix, wanted)).astype(np.int64)

    def largest(most: int, least: int = 1) -> int:
        found = np.flatnonzero(left[least : most + 1])
        return least + int(found[-1]) if len(found) else 0

    for pattern, count in sorted(zip(patterns, repeats), reverse=True):
        while count > 0:
            lengths: list[int] = []
            for place, size in enumerate(pattern):
                space = sequence - sum(lengths)
                last = place == len(pattern) - 1
                length = largest(space if last else min(space, size * unit), (size - 1) * unit + 1)
                if not length:
                    break
                lengths.append(length)
                left[length] -= 1
            taken = Counter(lengths)
            for length in lengths:
                left[length] += 1
            if len(lengths) < len(pattern):
                break
            times = int(min(count, *(left[n] // k for n, k in taken.items())))
            if not times:
                break
            for length, k in taken.items():
                left[length] -= times * k
            put(tuple(lengths), times)
            count -= times
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            at = bisect.bisect_left(spaces, length)
            if at == len(spaces):
                fit = sequence // length
                if count >= fit:
                    put((length,) * fit, count // fit)
                if count % fit:
                    put((length,) * (count % fit), 1)
                break
            space = spaces[at]
            lengths, repeats_left = open_packs[space].pop()
            if not open_packs[space]:
                del open_packs[space]
                spaces.pop(at)
            each = min(space // length, count)
            times = min(repeats_left, count // each)
            put(lengths + (length,) * each, times)
            if repeats_left > times:
                put(lengths, repeats_left - times)
            count -= each * times
    return done + [pack for packs in open_packs.values() for pack in packs]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first number of that length, first sequence, offset), sorted, from a plan."""
    rows, used, sequence = [], Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def tokenized_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of every row's token ids: doc_id, piece, start, length, ids_crc32 and the piece's number by length.

    The number counts pieces of one length within a task (``part``, ``number``).
    """

    def pieces(batches):
        encoder = PieceTokenizer(tokenizer)
        part = TaskContext.get().partitionId()
        seen = np.zeros(sequence + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            texts = batch.column("text").fill_null("")
            parts = (encoder.encode(texts.slice(low, TEXTS_AT_ONCE)) for low in range(0, len(texts), TEXTS_AT_ONCE))
            for row, ids in enumerate(chain.from_iterable(parts)):
                ids = np.append(ids, END_ID).astype("<u4")
                for number, start in enumerate(range(0, len(ids), sequence)):
                    piece = ids[start : start + sequence]
                    rows.append((row, number, start, len(piece), zlib.crc32(piece.tobytes()), part, int(seen[len(piece)])))
                    seen[len(piece)] += 1
            if rows:
                row, *columns = zip(*rows)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), *(pa.array(c, k) for c, k in zip(columns, kinds))], names
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, number long"
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """One row for each piece of each row of ``docs``, with its sequence and its offset there.

    A document is its token ids and an end id; null and empty texts are the
    end id alone. Only documents longer than ``sequence`` are cut. Rows that
    repeat a doc_id are packed each. ``tokenizer`` is the path of
    a word-level BPE vocabulary, by default the one in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_lineage(tokenized_pieces(docs, path, sequence), "token-pieces")
    counts = cut_lineage(pieces.groupBy("part", "length").agg(F.count("*").alias("pieces")), "length-counts")
    histogram = np.zeros(sequence + 1, dtype=np.int64)
    for length, total in counts.groupBy("length").agg(F.sum("pieces")).collect():
        histogram[length] = total
    places = _places(pack_histogram(histogram, sequence))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))

    def placed(batches):
        firsts = np.array(list(zip(places[:, 0].tolist(), places[:, 1].tolist())), dtype=[("length", "i8"), ("number", "i8")])
        for batch in batches:
            wanted = np.empty(batch.num_rows, dtype=firsts.dtype)
            wanted["length"] = batch.column("length").to_numpy()
            wanted["number"] = batch.column("rank").to_numpy()
            at = np.searchsorted(firsts, wanted, "right") - 1
            row = places[at]
            columns = [*batch.columns[:-1], pa.array(row[:, 2] + wanted["number"] - row[:, 1]), pa.array(row[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(starts, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("earlier")).alias("rank")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(placed, schema)
