"""Column profiles and approximate distinct counts against brute-force pandas results on the odd-rows tables."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from cashcast.plans.reports import approx_distinct_customers, customer_sketches


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def brute_profile(pdf: pd.DataFrame, schema) -> dict:
    out = {}
    for field in schema:
        name = field.name
        s = pdf[name]
        t = str(field.type)
        row = {"rows": len(s)}
        if t.startswith("list") or t.startswith("struct"):
            row["non_null"] = int(s.notna().sum())
            out[name] = row
            continue
        if t in ("double", "float"):
            s = s.where(~s.isna())
        if t.startswith("date"):
            s = s.map(lambda d: None if d is None or pd.isna(d) else float((pd.Timestamp(d) - pd.Timestamp("1970-01-01")).days))
        if t.startswith("timestamp"):
            s = s.map(lambda d: None if d is None or pd.isna(d) else (pd.Timestamp(d).tz_localize(None) - pd.Timestamp("1970-01-01")).total_seconds() / 86400.0)
        vals = s.dropna()
        row["non_null"] = len(vals)
        row["distinct_values"] = vals.nunique()
        if t in ("string", "bool"):
            text = vals.map(lambda v: ("true" if v else "false") if isinstance(v, (bool, np.bool_)) else str(v))
            counts = text.value_counts()
            if len(counts):
                best = counts.max()
                row["top"] = min(v for v, c in counts.items() if c == best)
                row["freq"] = int(best)
        else:
            x = np.sort(vals.astype(float).to_numpy())
            if len(x):
                row["mean"] = x.mean()
                row["min"], row["max"] = x[0], x[-1]
                row["p25"], row["p50"], row["p75"] = np.percentile(x, [25, 50, 75], method="linear")
                if len(x) > 1:
                    row["std"] = x.std(ddof=1)
        out[name] = row
    return out


def test_approximate_distinct_customers(spark, odd_dir):
    got = {(r["company_id"], r["invoice_month"]): r for r in approx_distinct_customers(spark, odd_dir).collect()}
    pdf = pq.read_table(os.path.join(odd_dir, "invoices.parquet")).to_pandas()
    pdf["invoice_month"] = pd.to_datetime(pdf["invoice_date"]).dt.to_period("M").dt.to_timestamp().dt.date
    exact = pdf.groupby(["company_id", "invoice_month"]).agg(invoices=("id", "nunique"), customers=("customer_id", "nunique"))
    assert len(got) == len(exact)
    for (company, month), row in exact.iterrows():
        g = got[(company, month)]
        assert g["invoices"] == row["invoices"]
        if row["customers"] < 20:
            assert g["customers"] == row["customers"]
        else:
            assert math.fabs(g["customers"] - row["customers"]) <= 0.05 * row["customers"]


def test_no_sketch_is_kept_per_invoice(spark):
    inv = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("a", 2, "x"), (None, 3, "y")], "company_id string, id long, customer_id string")
    found = customer_sketches(inv, ["company_id"], 0.01)
    assert {tuple(r) for r in found.collect()} == {("a", 2, 1), (None, 1, 1)}
    sketching = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "approx_count_distinct" in line]
    assert sketching and not any(" id#" in line for line in sketching)
