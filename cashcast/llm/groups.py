"""Compare rows that share a bucket, however many there are, and gather links into connected components.

Both helpers keep every task bounded. A bucket larger than a block is split
into cells, each holding one pair of blocks, so its comparisons spread over
many tasks while every pair still meets. Components are found by reducing
links task by task and contracting the graph with joins and map-side minima;
no task holds more than a fixed number of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.storage import cut_lineage

#: Links that one task holds at once while it joins them into components.
LINKS_PER_TASK = 1 << 20


def bucket_cells(members: DataFrame, bucket: str, spread_by: str, block: int, payload: DataFrame | None = None) -> DataFrame:
    """Members of buckets with two rows or more, sorted by cell within partitions.

    Adds ``cell_low``, ``cell_high`` (the two blocks a cell compares) and
    ``block``, the row's own block. A bucket of up to ``block`` rows is one
    cell; in a larger one each row is sent to every cell its block takes part
    in, and ``cell_low = cell_high`` marks comparisons within one block.
    ``spread_by`` names the column whose hash deals rows to blocks. ``payload``
    holds further columns for each value of it, joined only to rows that have a partner.
    """
    sizes = members.groupBy(bucket).agg(F.count("*").alias("_size")).filter("_size > 1")
    blocks = F.ceil(F.col("_size") / block).cast("int")
    cells = (
        members.join(sizes, bucket)
        .withColumn("_blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(spread_by), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
        .withColumn("cell_low", F.least("block", "_other"))
        .withColumn("cell_high", F.greatest("block", "_other"))
        .drop("_size", "_blocks", "_other")
    )
    if payload is not None:
        cells = cells.join(payload, spread_by)
    return cells.repartition(bucket, "cell_low", "cell_high").sortWithinPartitions(bucket, "cell_low", "cell_high")


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new combination of ``keys`` begins in a sorted table."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Cut a sorted stream of batches into tables of about ``rows`` rows that never split a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        cut = int(group_starts(table, keys)[-1])
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held and (table := pa.Table.from_batches(held)).num_rows:
        yield table


def _solved(links: DataFrame, tasks: int) -> DataFrame:
    """(node, component) as far as the links (a, b) of one task tell; every node of the task's links has a row."""

    def solved(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        ends = np.concatenate([table.column("a").to_numpy(), table.column("b").to_numpy()])
        nodes, at = np.unique(ends, return_inverse=True)
        root = local_components(len(nodes), at[: table.num_rows], at[table.num_rows :])
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["node", "component"])

    def parts(batches):
        held, rows = [], 0
        for batch in batches:
            if rows and rows + batch.num_rows > LINKS_PER_TASK:
                yield solved(held)
                held, rows = [], 0
            held.append(batch)
            rows += batch.num_rows
        if rows:
            yield solved(held)

    return links.coalesce(tasks).mapInArrow(parts, "node long, component long")


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) for every node of ``edges`` (columns a, b: long, not null) that has a link to another.

    ``component`` is a node of the component, the same for all its nodes.
    Tasks first reduce their own links to one per node. What is left after that is contracted in
    rounds: every node merges into the neighbour (or itself) that comes first
    in an order drawn anew each round, so nodes shrink by a constant factor in
    expectation, until one task's share of links remains and solves the rest. Each round's tables are
    written to the shared folder, so an executor lost later costs no earlier round.
    """
    links = cut_lineage(edges.filter("a <> b").select("a", "b"), "links")
    merges: list[DataFrame] = []
    while (tasks := -(-links.count() // LINKS_PER_TASK)) > 1:
        reduced = _solved(links, tasks).filter("node <> component")
        links = cut_lineage(reduced.select(F.col("node").alias("a"), F.col("component").alias("b")), "links")

        def place(node: str):
            return F.struct(F.xxhash64(F.lit(len(merges)), node).alias("place"), F.col(node).alias("node"))

        first = links.union(links.select("b", "a")).groupBy("a").agg(F.min(place("b")).alias("first"))
        merge = cut_lineage(first.select("a", F.least("first", place("a"))["node"].alias("to")), "merge")
        merges.append(merge)
        left, right = merge.withColumnRenamed("to", "new_a"), merge.select(F.col("a").alias("b"), F.col("to").alias("new_b"))
        moved = links.join(left, "a").join(right, "b").filter("new_a <> new_b")
        links = cut_lineage(moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")), "links")
    labels = cut_lineage(_solved(links, 1), "components")
    for merge in reversed(merges):
        later = labels.withColumnRenamed("node", "to")
        labels = merge.join(later, "to", "left").select(F.col("a").alias("node"), F.coalesce("component", "to").alias("component"))
    return labels


def local_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest row number connected to each of ``count`` rows by the pairs (left, right)."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(root, before):
            return root
