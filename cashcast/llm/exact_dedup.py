"""Exact duplicates by an exchange of compressed fingerprints, then a byte comparison of the suspects.

Senders (chunks of the digest table) cut their sorted, distinct fingerprints
into ranges and send each range, Golomb-coded, to the range's owner. An owner answers with a
bitmap of the fingerprints that several senders hold. Only documents whose
fingerprint is marked are read again and grouped by their bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.operators.joins import join_small
from cashcast.storage import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
CHUNK_ROWS = 1 << 20
OWNER_ROWS = 1 << 20


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted, distinct unsigned numbers by their gaps: (bits kept whole, unary quotients, remainders)."""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = max(1, int(values[-1]) // len(values)) if len(values) else 1
    low = max(0, mean.bit_length() - 1)
    quotients = (gaps >> np.uint64(low)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(values), dtype=np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    rest = ((gaps[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    return low, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def golomb_decode(count: int, low: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The numbers that :func:`golomb_encode` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)) == 0)[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=count * low).reshape(count, low).astype(np.uint64)
    remainders = (bits << np.arange(low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(low)) + remainders, dtype=np.uint64)


def _bitmap(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bitmap: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count).astype(bool)


_MESSAGE = "chunk string, owner int, count int, low int, quotients binary, remainders binary, repeated binary"


def _messages(digests: DataFrame, owners: int) -> DataFrame:
    """A chunk's distinct fingerprints for each owner, coded, with a bitmap of those it holds more than once."""

    def messages(held: list[np.ndarray], number: int) -> pa.RecordBatch:
        prints, counts = np.unique(np.concatenate(held).view(np.uint64), return_counts=True)
        owner = ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        rows = []
        for part in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(owner)) + 1):
            chunk = f"{TaskContext.get().partitionId()}-{number}"
            rows.append((chunk, owner[part[0]], len(part), *golomb_encode(prints[part]), _bitmap(counts[part] > 1)))
        columns = ["chunk", "owner", "count", "low", "quotients", "remainders", "repeated"]
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)

    def chunks(batches):
        held, number = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column("fingerprint").to_numpy())
            if sum(map(len, held)) >= CHUNK_ROWS:
                yield messages(held, number)
                held, number = [], number + 1
        if held:
            yield messages(held, number)

    return digests.select("fingerprint").mapInArrow(chunks, _MESSAGE)


def _answers(messages: DataFrame) -> DataFrame:
    """For each message, a bitmap of the fingerprints that other chunks sent to the same owner too."""

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        coded = zip(frame["count"], frame["low"], frame["quotients"], frame["remainders"])
        sent = [golomb_decode(*message) for message in coded]
        prints, counts = np.unique(np.concatenate(sent), return_counts=True)
        shared = [_bitmap(counts[np.searchsorted(prints, part)] > 1) for part in sent]
        return pd.DataFrame({"chunk": frame["chunk"], "owner": frame["owner"], "shared": shared})

    columns = messages.select("chunk", "owner", "count", "low", "quotients", "remainders")
    return columns.groupBy("owner").applyInPandas(answer, "chunk string, owner int, shared binary")


def suspect_fingerprints(digests: DataFrame) -> DataFrame:
    """Distinct values of ``fingerprint`` that at least two rows hold."""
    spark = digests.sparkSession
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-digests.count() // OWNER_ROWS))
    messages = cut_lineage(_messages(digests, owners), "fingerprint-messages")

    def marked(batches):
        for batch in batches:
            for m in batch.to_pylist():
                prints = golomb_decode(m["count"], m["low"], m["quotients"], m["remainders"])
                hit = _flags(m["repeated"], m["count"]) | _flags(m["shared"], m["count"])
                yield pa.RecordBatch.from_arrays([pa.array(prints[hit].view(np.int64))], ["fingerprint"])

    return messages.join(_answers(messages), ["chunk", "owner"]).mapInArrow(marked, "fingerprint long").distinct()


def text_without_space(text="text"):
    """The text with every ASCII white-space character removed; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if the same but for ASCII white space; null counts as
    empty. The row with most code points in its original text stays, then
    the smallest doc_id. Rows that repeat a whole document all name the same keep_id, and
    ``kept`` holds for each of them. A null doc_id never names a group
    that has another id.
    """
    digests = cut_lineage(
        docs.select(
            "doc_id",
            F.sha2(text_without_space(), 256).alias("text_sha256"),
        ).withColumn("fingerprint", F.xxhash64("text_sha256")),
        "text-digests",
    )
    suspects = cut_lineage(
        digests.join(suspect_fingerprints(digests), "fingerprint", "left_semi").select(F.xxhash64("doc_id").alias("_row")).distinct(),
        "suspects",
    )
    texts = join_small(docs.withColumn("_row", F.xxhash64("doc_id")), suspects, "_row", "left_semi")
    best = F.max(F.struct(F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"), (-F.col("doc_id")).alias("id")))
    groups = (
        texts.select("doc_id", "text", text_without_space().alias("bytes"))
        .groupBy("bytes")
        .agg(F.count("*").alias("group_size"), best.alias("best"))
        .filter("group_size > 1")
        .select(F.sha2("bytes", 256).alias("text_sha256"), "group_size", (-F.col("best.id")).alias("keep_id"))
    )
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, each document once, with all their columns."""
    marked = cut_lineage(exact_duplicates(docs), "exact-duplicates")
    keyed = docs.withColumn("_sha", F.sha2(text_without_space(), 256))
    dropped = marked.filter("not kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_other")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_other"))
    left = join_small(keyed, dropped, same, "left_anti")
    again = marked.filter("kept").groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_other")).count().filter("count > 1")
    if not again.isEmpty():
        once = join_small(left, again, same, "left_semi").dropDuplicates(["doc_id", "_sha"])
        left = join_small(left, again, same, "left_anti").union(once)
    return left.drop("_sha")
