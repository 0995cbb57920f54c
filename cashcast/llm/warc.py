"""Web archives of captured pages, and a capture index merged from the archives' sorted runs.

Pages are written as WARC/1.0 records, equal payloads once with revisits
referring to them. Reading an archive back gives one run of index rows sorted by URL key and
time. Runs are cut at shared key ranges, and within each range a loser tree
merges what every run holds of it, which yields capture histories in global order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.operators.joins import join_small
from cashcast.storage import cut_lineage, new_output_dir

END = "\r\n\r\n"
#: Page ids stand for the second of capture. They start over at the year 2100, so that any id has a date.
LAST_SECOND = 4_102_444_800
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 1000
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
FIELDS = "url_key string, captured_at string, page_id {kind}, payload_bytes long, payload_digest string, record_type string, refers_to {kind}, archive string, record_start long"


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) as text files of whole records.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes the one with the
    largest page_id is a response and the others are revisits; all smaller ones are
    responses. A null page is an empty payload. Capture times follow page ids, one second apart.
    """
    body = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", body.alias("body"), F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("bytes"))
    shared = (
        pages.select("page_id", F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("bytes"))
        .filter(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("captures")).filter("captures > 1")
        .drop("captures")
    )
    joined = join_small(digested, cut_lineage(shared, "shared-payloads"), "digest")
    revisit = F.coalesce(F.col("page_id") != F.col("response_id"), F.lit(False))
    date = F.date_format(F.timestamp_seconds(F.pmod(F.coalesce(F.col("page_id"), F.lit(0)).cast("long"), F.lit(LAST_SECOND))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    target = F.regexp_replace(F.col("url"), r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit("WARC/1.0"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Date", date),
        _header("WARC-Target-URI", target),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Payload-Length", F.col("bytes")),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("response_id").cast("string"), F.lit(">")))),
        _header("WARC-Profile", F.when(revisit, PROFILE)),
        _header("Content-Type", F.lit("text/html; charset=utf-8")),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit(END),
        F.when(revisit, "").otherwise(F.col("body")),
    )
    joined.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(folder)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then the rest, without scheme or ``www``."""
    rest = url.split("://", 1)[-1]
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = rest[:cut].rsplit("@", 1)[-1].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + quote(rest[cut:] or "/", safe="/?&=#%:;,+@!$'()*~[]")


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], memoryview]]:
    """Start, headers and block of every record, cut by the lengths that the headers give."""
    view, at = memoryview(archive), 0
    while at < len(archive):
        end = archive.index(END.encode(), at)
        first, *lines = archive[at:end].decode("utf-8").split("\r\n")
        if first != "WARC/1.0":
            raise ValueError(f"no record starts at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        start = end + len(END)
        stop = start + int(headers["Content-Length"])
        yield at, headers, view[start:stop]
        at = stop + len(END)


def _page(reference: str | None) -> int | None:
    number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def index_row(archive: str, start: int, headers: dict[str, str], block: memoryview) -> tuple:
    """The record's index row; a response whose block does not match its digest raises."""
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = headers["WARC-Type"]
    if kind == "response" and hashlib.sha1(block).hexdigest() != digest:
        raise ValueError(f"{archive}: the record at byte {start} is damaged")
    url, page = headers.get("WARC-Target-URI"), _page(headers["WARC-Record-ID"])
    length = int(headers["WARC-Payload-Length"])
    return (url_key(url) if url else "", headers["WARC-Date"], page, length, digest, kind, _page(headers.get("WARC-Refers-To")), archive, start)


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, the winner moves on."""
    count = len(runs)
    if not count:
        return
    heads = [(run[0], number) if run else None for number, run in enumerate(runs)]
    places = [0] * count

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a] < heads[b]

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if count > 1 else 0
    while heads[winner] is not None:
        yield heads[winner][0]
        places[winner] += 1
        run = runs[winner]
        heads[winner] = (run[places[winner]], winner) if places[winner] < len(run) else None
        node = (winner + count) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def read_captures(spark: SparkSession, folder: str, kind: str = "bigint") -> DataFrame:
    """The index of all archives in ``folder``, one row per record, in global order of URL key, time and page."""
    fields = FIELDS.format(kind=kind)
    number = pa.int32() if kind == "int" else pa.int64()
    types = [pa.string(), pa.string(), number, pa.int64(), pa.string(), pa.string(), number, pa.string(), pa.int64()]
    schema = pa.schema([(field.split()[0], t) for field, t in zip(fields.split(", "), types)])

    def order(row: tuple) -> tuple:
        return row[0], row[1], row[2] is not None, row[2], row[7], row[8]

    def runs(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                archive = path.rsplit("/", 1)[-1]
                rows = [index_row(archive, *record) for record in records(content.as_py())]
                if rows:
                    yield _batch(sorted(rows, key=order), schema)

    def merged(batches):
        held: list[list[tuple]] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                keyed = (order(row), row)
                if held and held[-1][-1][0] <= keyed[0]:
                    held[-1].append(keyed)
                else:
                    held.append([keyed])
        done: list[tuple] = []
        for _, row in merge_runs(held):
            done.append(row)
            if len(done) == 10_000:
                yield _batch(done, schema)
                done = []
        if done:
            yield _batch(done, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.mapInArrow(runs, fields).repartitionByRange(partitions, "url_key", "captured_at", "page_id").mapInArrow(merged, fields)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives in the shared folder and return their capture index.

    One row for each row of ``pages``: page_id, payload_bytes, payload_digest,
    record_type, refers_to, url_key, captured_at, archive, record_start. A null url has
    an empty key. Rows that repeat a page_id are records of their own and all responses or all revisits.
    """
    spark = pages.sparkSession
    folder = new_output_dir(spark, "archives")
    write_archives(pages, folder)
    captures = read_captures(spark, folder, pages.schema["page_id"].dataType.simpleString())
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return captures.select(*first, *(c for c in captures.columns if c not in first))
