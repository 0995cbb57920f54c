"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Documents get a 64-bit fingerprint of their word shingles. Distinct
fingerprints are cut into blocks of bits; two that differ in at most
``radius`` bits agree on all bits of at least one choice of
``blocks - radius`` blocks, so bucketing by every such choice lets every
wanted pair meet. Within a bucket, distances are counted bit plane by bit plane for
64 partners at once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.groups import bucket_cells, connected_components, group_starts, local_components, whole_groups
from cashcast.operators.joins import join_small
from cashcast.storage import cut_lineage

WIDTH = 3
RADIUS = 3
SEED = 42

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, width: int = WIDTH) -> int:
    """Signed 64-bit SimHash of the text's word shingles; a text without words has fingerprint 0.

    A-Z are lower-cased, words are parted by ASCII white space, and a text
    of fewer than ``width`` words is one shingle. A bit is set if more than
    half of the shingles' XXH64 values have it set, repeats counted.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(width, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(line[a:b], SEED) for a, b in zip(starts, stops)]), dtype=np.uint8)
    count = len(hashes) // 8
    seen = np.bincount((hashes.reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256)
    bits = (seen @ _BYTE_BITS).ravel() * 2 > count
    return int(np.packbits(bits).view(">i8")[0])


def with_fingerprints(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, fingerprint) for every row, repeated and null ids included."""

    def rows(batches):
        for batch in batches:
            prints = [fingerprint(t, width) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, fingerprint long")


def within_radius(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j of unsigned 64-bit fingerprints that differ in at most ``radius`` bits.

    Bit k of 64 fingerprints lies in one word of plane k. For each fingerprint
    and each word of partners, differing bits are added into vertical counters by carry-save steps;
    a counter that passes the radius leaves its partner out for good, and a word whose
    64 partners are all out is abandoned.
    """
    count = len(prints)
    words = -(-count // 64)
    bits = ((prints[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1)).astype(np.uint8)
    padded = np.zeros((64, words * 64), dtype=np.uint8)
    padded[:, :count] = bits
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    rows, cols = np.nonzero(np.arange(words)[None, :] >= np.arange(count)[:, None] // 64)
    later = np.arange(words * 64)[None, :] > np.arange(count)[:, None]
    later[:, count:] = False
    out = ~np.packbits(later, axis=1, bitorder="little").view("<u8")[rows, cols]
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    counter = [np.full(len(rows), -(start >> k & 1) & (2**64 - 1), dtype=np.uint64) for k in range(digits)]
    flip = (-bits.astype(np.int64)).view(np.uint64)
    for k in range(64):
        carry = planes[k][cols] ^ flip[k][rows]
        for place in counter:
            carried = place & carry
            place ^= carry
            carry = carried
        out |= carry
        if k % 4 == 3:
            alive = out != np.uint64(2**64 - 1)
            if not alive.all():
                rows, cols, out = rows[alive], cols[alive], out[alive]
                counter = [place[alive] for place in counter]
            if not len(rows):
                break
    cell, bit = np.nonzero(np.unpackbits((~out).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return rows[cell], cols[cell] * 64 + bit


def close_prints(prints: DataFrame, radius: int = RADIUS, spare_blocks: int = 3, block: int = 512) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in at most ``radius`` bits.

    The 64 bits are cut into ``radius + spare_blocks`` blocks and bucketed by
    each choice of ``spare_blocks`` of them: 20 keys of about 32 bits for
    radius 3. Within a comparison, linked fingerprints point to
    the smallest row they reach there, so links grow with rows, not pairs.
    """
    edges = np.linspace(0, 64, radius + spare_blocks + 1).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, spare_blocks)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))))
    members = prints.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))

    def links(batches):
        cell = ["bucket", "cell_low", "cell_high"]
        for table in whole_groups(batches, cell, 8 * block):
            values = table.column("fingerprint").to_numpy()
            starts = np.append(group_starts(table, cell), len(values))
            low = 0
            while low < len(values):
                high = int(starts[max(np.searchsorted(starts, low + 2 * block, "right") - 1, np.searchsorted(starts, low, "right"))])
                part = np.unique(values[low:high])
                left, right = within_radius(part.view(np.uint64), radius)
                root = local_components(len(part), left, right)
                linked = np.flatnonzero(root != np.arange(len(part)))
                yield pa.RecordBatch.from_arrays([pa.array(part[linked]), pa.array(part[root[linked]])], ["a", "b"])
                low = high

    return bucket_cells(members, "bucket", "fingerprint", block).mapInArrow(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = WIDTH, radius: int = RADIUS) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``radius`` bits. Null and empty texts
    have fingerprint 0 and are linked like any other. Rows with a null
    doc_id belong to their group but never name it, unless it has no other id.
    """
    stored = cut_lineage(with_fingerprints(docs, width), "fingerprints")
    distinct = stored.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = connected_components(close_prints(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(links, "fingerprint", "left")
    linked = grouped.filter("component is not null")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(smallest, "component").select("fingerprint", "component_id").union(
        grouped.filter("component is null").select("fingerprint", "first_id")
    )
    return stored.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their group, with all columns.

    An id that repeats stays whole if any of its rows names a group; rows with a null doc_id stay.
    """
    named = F.max(F.col("doc_id") == F.col("component_id"))
    dropped = near_duplicate_groups(docs, width, radius).groupBy("doc_id").agg(named.alias("named")).filter("not named").select("doc_id")
    return join_small(docs, cut_lineage(dropped, "near-duplicates"), "doc_id", "left_anti")
