"""Ordered exclusion rules with an audit report.

A rule list is an ordered sequence of ``(name, predicate)``. Every predicate
is evaluated on the *unfiltered* input; a null comparison matches nothing.
A row is removed by the first rule it matches. The report gives per rule:
the share of all input rows it matches, the rows still present when it is
applied, and the share of those it removes.

The kept rows are one projection and a filter; the whole report is an aggregate
to a few counts over the input, so neither needs a shuffle of the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]

REPORT_COLUMNS = [
    "step_type",
    "dataset",
    "step_num",
    "rule",
    "pct_of_unfiltered",
    "rows_applied_to",
    "pct_filtered_at_step",
]


def _matches(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def first_hit(rules: Sequence[Rule]) -> Column:
    """1-based index of the first rule a row matches, null when it matches none."""
    expr = None
    for i in reversed(range(len(rules))):
        hit = F.when(_matches(rules[i][1]), F.lit(i + 1))
        expr = hit if expr is None else hit.otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("int")


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that match none of the rules."""
    keep = None
    for _, pred in rules:
        miss = ~_matches(pred)
        keep = miss if keep is None else keep & miss
    return df if keep is None else df.filter(keep)


def rule_report(df: DataFrame, rules: Sequence[Rule], step_type: str, dataset: str) -> DataFrame:
    """One report row per rule, computed by one aggregate over ``df``.

    Rows are counted by which rules they match, so each rule is decided once a row; the rest is read off these few counts.
    """
    matched = [F.col(f"_matches{i}") for i in range(len(rules))]
    alike = df.select(*[_matches(pred).alias(f"_matches{i}") for i, (_, pred) in enumerate(rules)]).groupBy(*matched)
    hit = first_hit([(name, match) for (name, _), match in zip(rules, matched)])

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

    aggs = [rows_where(F.lit(True)).alias("_total")]
    for i, match in enumerate(matched):
        aggs.append(rows_where(match).alias(f"_m{i}"))
        aggs.append(rows_where(hit == F.lit(i + 1)).alias(f"_r{i}"))
    counts = alike.agg(F.count(F.lit(1)).alias("_rows")).agg(*aggs)
    total = F.col("_total")
    rows = []
    removed_before = F.lit(0).cast("long")
    for i, (name, _) in enumerate(rules):
        applied = total - removed_before
        rows.append(
            F.struct(
                F.lit(step_type).alias("step_type"),
                F.lit(dataset).alias("dataset"),
                F.lit(i + 1).alias("step_num"),
                F.lit(name).alias("rule"),
                F.try_divide(F.col(f"_m{i}").cast("double"), total.cast("double")).alias(
                    "pct_of_unfiltered"
                ),
                applied.cast("long").alias("rows_applied_to"),
                F.try_divide(F.col(f"_r{i}").cast("double"), applied.cast("double")).alias(
                    "pct_filtered_at_step"
                ),
            )
        )
        removed_before = removed_before + F.col(f"_r{i}")
    return counts.select(F.inline(F.array(*rows))).select(*REPORT_COLUMNS)


def stack_reports(parts: Sequence[tuple[DataFrame, int]]) -> DataFrame:
    """Reports stacked in order, each row numbered by its 1-based place in the stack.

    ``parts`` pairs each report with its number of rules, which is known
    when the rule list is built, so positions need no global sort.
    """
    out = None
    offset = 0
    for report, n_rules in parts:
        numbered = report.select(
            (F.lit(offset) + F.col("step_num")).cast("int").alias("position"), *REPORT_COLUMNS
        )
        out = numbered if out is None else out.unionByName(numbered)
        offset += n_rules
    return out
