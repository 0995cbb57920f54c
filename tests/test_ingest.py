"""Raw CSV ingest against a plain-Python parser of the same rules, and the per-file audit's laws."""

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from cashcast.plans import ingest
from cashcast.sources import landing as ld
from cashcast.storage import read_stored

DATE_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$")
PLAIN_NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


@pytest.fixture(scope="module")
def landing(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "landing_lines.parquet"))


@pytest.fixture(scope="module")
def raw_lines(data_root):
    return pq.read_table(os.path.join(data_root, "odd", "landing_lines.parquet")).to_pylist()


def split_fields(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def typed(value, kind):
    if value is None or value in ("", "inf"):
        return None
    if kind == "date":
        if not DATE_TEXT.match(value):
            return None
        try:
            return dt.datetime.strptime(value[:10], "%Y-%m-%d").date()
        except ValueError:
            return None
    if kind == "double":
        return float(value) if PLAIN_NUMBER.match(value) else None
    return value


def brute_parse(raw_lines, kind, fields, failed):
    files = {}
    for r in raw_lines:
        files.setdefault(r["file_name"], []).append(r)
    rows, quarantined = [], {}
    for name, lines in files.items():
        base = name.rsplit("/", 1)[-1]
        k = "invoice_payments" if base.startswith("invoice_payments_") else "invoice" if base.startswith("invoice_") else "unknown"
        if k != kind:
            continue
        lines = sorted(lines, key=lambda r: r["line_no"])
        clean = {r["line_no"]: re.sub("\r$", "", r["line"]) for r in lines}
        header = clean[1].removeprefix("\ufeff") if 1 in clean else None
        names = header.split(",") if header is not None else []
        for r in lines:
            text = clean[r["line_no"]]
            if r["line_no"] == 1 or text.strip() == "" or text == header:
                continue
            values = split_fields(text)
            if len(values) != len(names):
                quarantined[name] = quarantined.get(name, 0) + 1
                continue
            row = {f: typed(values[names.index(f)], t) if f in names else None for f, t in fields}
            if failed(row):
                quarantined[name] = quarantined.get(name, 0) + 1
                continue
            rows.append((name, r["line_no"], *[row[f] for f, _ in fields]))
    return rows, quarantined


def invoice_fails(r):
    required = ["id", "invoice_date", "status", "amount_inv", "currency", "company_id", "customer_id", "root_exchange_rate_value"]
    return any(r[c] is None for c in required) or r["amount_inv"] <= 0 or r["root_exchange_rate_value"] <= 0


def payment_fails(r):
    if r["invoice_id"] is None or r["transaction_date"] is None or r["root_exchange_rate_value"] is None:
        return True
    if r["root_exchange_rate_value"] <= 0 or (r["amount"] is not None and r["amount"] <= 0):
        return True
    return (r["amount"] is None) != (r["converted_amount"] is None)


def same_rows(got, want):
    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(b, float):
                assert a is not None and math.isclose(a, b, rel_tol=1e-12)
            else:
                assert a == b, (g, w)


@pytest.mark.parametrize(
    "kind,fields,fails,parse",
    [
        ("invoice", ld.INVOICE_FIELDS, invoice_fails, ld.parse_invoice_files),
        ("invoice_payments", ld.PAYMENT_FIELDS, payment_fails, ld.parse_payment_files),
    ],
)
def test_parse_matches_plain_python(landing, raw_lines, kind, fields, fails, parse):
    want, want_q = brute_parse(raw_lines, kind, fields, fails)
    parsed = parse(landing)
    got = [tuple(r) for r in parsed.rows.select("file_name", "line_no", *[f for f, _ in fields]).collect()]
    same_rows(got, want)
    got_q = {r["file_name"]: r["count"] for r in parsed.quarantine.groupBy("file_name").count().collect()}
    assert got_q == want_q
    assert want, "the odd-rows landing table should hold files of this kind"


def test_audit_adds_up(landing):
    for r in ld.file_audit(landing).collect():
        if r["kind"] == "unknown":
            assert r["parsed"] == 0 and r["quarantined"] == 0
        else:
            assert r["data_lines"] == r["parsed"] + r["quarantined"], r
        assert r["lines"] >= r["data_lines"]


def test_empty_fields_anywhere(spark):
    names = ["amount", "root_exchange_rate_value", "transaction_date", "invoice_id", "company_id", "converted_amount"]
    value = {"amount": "5.0", "root_exchange_rate_value": "1.5", "transaction_date": "2020-01-01", "invoice_id": "7", "company_id": '"c,d"', "converted_amount": "7.5"}
    lines = []
    for shift in range(6):
        order, file = names[shift:] + names[:shift], f"landing/2020-01-02/invoice_payments_{shift}.csv"
        gaps = [(), ("amount", "converted_amount"), ("company_id",), ("amount", "converted_amount", "company_id"), ("invoice_id",), tuple(names)]
        lines += [(file, 1, ",".join(order))]
        lines += [(file, n, ",".join("" if name in gap else value[name] for name in order)) for n, gap in enumerate(gaps, 2)]
    raw = [dict(zip(("file_name", "line_no", "line"), line)) for line in lines]
    want, want_q = brute_parse(raw, "invoice_payments", ld.PAYMENT_FIELDS, payment_fails)
    landing = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = ld.parse_payment_files(landing)
    same_rows([tuple(r) for r in parsed.rows.collect()], want)
    assert len(want) == 24 and sum(want_q.values()) == parsed.quarantine.count() == 12
    assert {r.reason for r in parsed.quarantine.collect()} == {"missing_invoice_id"}
    assert all(r.data_lines == 6 and r.parsed == 4 and r.quarantined == 2 for r in ld.file_audit(landing).collect())


def test_parsed_files_are_stored_with_their_quarantine(spark, small_dir, tmp_path):
    for _ in range(2):
        rows = ingest.ingest_payment_files(spark, small_dir, str(tmp_path))
    assert rows.count() == read_stored(spark, str(tmp_path), "payments").count() > 0
    assert read_stored(spark, str(tmp_path), "quarantine").columns == ["file_name", "line_no", "line", "reason"]
