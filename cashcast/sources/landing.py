"""Raw CSV drops stored line by line, parsed into typed invoice and payment rows.

The landing table holds one row per physical line (file, line number,
text). Parsing is native column work: each file's header (line 1) is joined
to its lines, fields are split on commas outside double quotes, and every
target column is looked up by name in the header, so files may order their
columns freely and omit optional ones. Lines that cannot be read, or whose
values fail the input checks, go to a quarantine table with the reason.
The per-file header table is broadcast only when its size is proven small;
no single file, however large, is funnelled through one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.operators.checks import failed_check
from cashcast.operators.joins import join_small

BOM = "\ufeff"
# A field follows a comma, one being put before the line, and runs to the next comma outside double quotes;
# a quote that is never closed holds the rest of the line.
FIELD = ',((?:[^,"]|"[^"]*+(?:"|$))*+)'
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

INVOICE_FIELDS = [
    ("id", "string"),
    ("due_date", "date"),
    ("invoice_date", "date"),
    ("status", "string"),
    ("amount_inv", "double"),
    ("currency", "string"),
    ("company_id", "string"),
    ("customer_id", "string"),
    ("account_id", "string"),
    ("cleared_date", "date"),
    ("root_exchange_rate_value", "double"),
]

PAYMENT_FIELDS = [
    ("amount", "double"),
    ("root_exchange_rate_value", "double"),
    ("transaction_date", "date"),
    ("invoice_id", "string"),
    ("company_id", "string"),
    ("converted_amount", "double"),
]


def file_kind(file_name: Column) -> Column:
    """'invoice_payments', 'invoice' or 'unknown' from the file's base name."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return (
        F.when(base.startswith("invoice_payments_"), F.lit("invoice_payments"))
        .when(base.startswith("invoice_"), F.lit("invoice"))
        .otherwise(F.lit("unknown"))
    )


def clean_lines(landing: DataFrame) -> DataFrame:
    """Lines without a leading byte-order mark on line 1 and without one trailing carriage return."""
    text = F.when(F.col("line").endswith("\r"), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line"))
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BOM}", "")).otherwise(text)
    return landing.select(
        "file_name",
        "line_no",
        "line",
        file_kind(F.col("file_name")).alias("kind"),
        text.alias("text"),
        (F.col("line_no") == 1).alias("_is_first"),
        ((F.col("line_no") == 1) & F.col("line").startswith(BOM)).alias("has_bom"),
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Every line with its file's header text, and flags for blank and header lines."""
    headers = lines.filter(F.col("_is_first")).select(
        "file_name", F.col("text").alias("header"), F.col("has_bom").alias("file_has_bom")
    )
    joined = join_small(lines, headers, "file_name", "left")
    return joined.withColumns(
        {
            "_blank": F.trim(F.col("text")) == F.lit(""),
            "_is_header": F.col("text") == F.col("header"),
        }
    )


def _null_text(v: Column) -> Column:
    return F.when((v == F.lit("")) | (v == F.lit("inf")), F.lit(None).cast("string")).otherwise(v)


def _typed(v: Column, kind: str) -> Column:
    v = _null_text(v)
    if kind == "date":
        day = F.substring(v, 1, 10)
        return F.when(v.rlike(DATE_TEXT), F.try_to_date(day, "yyyy-MM-dd"))
    if kind == "double":
        return F.when(v.rlike(PLAIN_NUMBER), v.try_cast("double"))
    return v


@dataclass
class Parsed:
    rows: DataFrame  # file_name, line_no and the typed columns
    quarantine: DataFrame  # file_name, line_no, line, reason


def tagged_lines(landing: DataFrame, kind: str, fields: list[tuple[str, str]], checks) -> DataFrame:
    """All lines of one kind of file with typed columns; ``is_data`` marks data lines, ``reason`` why one can't be used."""
    lines = with_headers(clean_lines(landing).filter(F.col("kind") == F.lit(kind)))
    is_data = ~F.col("_is_first") & ~F.col("_blank") & ~F.coalesce(F.col("_is_header"), F.lit(False))
    values = F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(FIELD), F.lit(1))
    values = F.transform(values, lambda f: F.regexp_replace(f, '"', ""))
    lines = lines.select(
        "file_name", "line_no", "line", "kind", "has_bom", is_data.alias("is_data"), F.split("header", ",", -1).alias("_names"), values.alias("_values")
    )
    typed = []
    for name, typ in fields:
        pos = F.array_position(F.col("_names"), F.lit(name))
        raw = F.when(pos > 0, F.get(F.col("_values"), pos.cast("int") - 1))
        typed.append(_typed(raw, typ).alias(name))
    bad_count = F.coalesce(F.size("_values") != F.size("_names"), F.lit(True))
    lines = lines.select("*", *typed)
    return lines.withColumn("reason", F.when(bad_count, F.lit("field_count")).otherwise(failed_check(checks))).drop("_names", "_values")


def parse_files(landing: DataFrame, kind: str, fields: list[tuple[str, str]], checks) -> Parsed:
    """Parse the data lines of one kind of file into typed rows, quarantining the rest."""
    data = tagged_lines(landing, kind, fields, checks).filter("is_data")
    rows = data.filter(F.col("reason").isNull()).select("file_name", "line_no", *[n for n, _ in fields])
    return Parsed(rows=rows, quarantine=data.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"))


def invoice_line_checks():
    c = F.col
    required = ["id", "invoice_date", "status", "amount_inv", "currency", "company_id", "customer_id", "root_exchange_rate_value"]
    checks = [(f"missing_{n}", c(n).isNull()) for n in required]
    checks += [
        ("amount_not_positive", c("amount_inv") <= 0),
        ("exchange_rate_not_positive", c("root_exchange_rate_value") <= 0),
    ]
    return checks


def payment_line_checks():
    c = F.col
    return [
        ("missing_invoice_id", c("invoice_id").isNull()),
        ("missing_transaction_date", c("transaction_date").isNull()),
        ("missing_exchange_rate", c("root_exchange_rate_value").isNull()),
        ("exchange_rate_not_positive", c("root_exchange_rate_value") <= 0),
        ("amount_not_positive", c("amount") <= 0),
        ("converted_amount_inconsistent", c("amount").isNull() != c("converted_amount").isNull()),
    ]


def parse_invoice_files(landing: DataFrame) -> Parsed:
    return parse_files(landing, "invoice", INVOICE_FIELDS, invoice_line_checks())


def parse_payment_files(landing: DataFrame) -> Parsed:
    return parse_files(landing, "invoice_payments", PAYMENT_FIELDS, payment_line_checks())


def file_audit(landing: DataFrame) -> DataFrame:
    """Per file: lines, data lines, parsed rows, quarantined lines and whether it has a byte-order mark."""
    columns = ["file_name", "kind", "is_data", "reason", "has_bom"]
    lines = with_headers(clean_lines(landing).filter("kind = 'unknown'")).select(
        "file_name", "kind", (~F.col("_is_first") & ~F.col("_blank") & ~F.coalesce("_is_header", F.lit(False))).alias("is_data"),
        F.lit(None).cast("string").alias("reason"), "has_bom",
    )
    lines = lines.union(tagged_lines(landing, "invoice", INVOICE_FIELDS, invoice_line_checks()).select(*columns))
    lines = lines.union(tagged_lines(landing, "invoice_payments", PAYMENT_FIELDS, payment_line_checks()).select(*columns))
    known = F.col("is_data") & (F.col("kind") != "unknown")
    return lines.groupBy("file_name", "kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_data").alias("data_lines"),
        F.count_if(known & F.col("reason").isNull()).alias("parsed"),
        F.count_if(known & F.col("reason").isNotNull()).alias("quarantined"),
        F.max("has_bom").alias("has_bom"),
    )
