"""Near-duplicate embedding vectors by p-stable hashing and an exact cosine check.

Normalised vectors are projected on seeded random directions and the projections cut
into steps of ``STEP``. ``DIRECTIONS`` steps together are a bucket key, and
each vector has one key for each of ``TABLES`` tables. Every pair that shares
a bucket is compared. At a cosine of exactly 0.93 a pair meets with a
probability of 0.995, at 0.97 with over 0.9999. With far larger tables, raise
``DIRECTIONS`` and ``TABLES`` together to keep buckets small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.groups import bucket_cells, connected_components, group_starts, local_components, whole_groups
from cashcast.storage import cut_lineage

TABLES = 24
DIRECTIONS = 10
STEP = 2.0
SEED = 11


def bucket_keys(vectors: np.ndarray, tables: int, directions: int, step: float, seed: int) -> np.ndarray:
    """One 64-bit key for each row of unit vectors and each table."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    lines = rng.standard_normal((vectors.shape[1], tables * directions))
    steps = np.floor((vectors @ lines + rng.uniform(0, step, tables * directions)) / step).astype(np.int64)
    factors = rng.integers(1, 2**63, directions, dtype=np.int64) | 1
    return (steps.reshape(len(vectors), tables, directions) * factors).sum(axis=2)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def similar_vectors(
    classes: DataFrame, threshold: float, tables: int = TABLES, directions: int = DIRECTIONS, step: float = STEP, block: int = 256
) -> DataFrame:
    """Neighbour counts and links of distinct vectors (class_id, label, vector, copies).

    Rows (a, b, near): ``near`` adds up, over the rows of ``a``, to the number of
    other vectors, copies counted, with a cosine of ``threshold`` or more; a
    pair is counted only in the first table where it meets. ``b`` is null or a class connected to ``a``.
    """

    def keyed(batches):
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for width in np.unique(sizes):
                part = batch.filter(pa.array(sizes == width))
                values = _matrix(part.column("vector"), int(width)).astype(float)
                values /= np.abs(values).max(axis=1, keepdims=True)
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                keys = bucket_keys(values, tables, directions, step, SEED)
                columns = [part.column("class_id"), part.column("label"), part.column("copies")]
                columns += [pa.array(list(values), pa.list_(pa.float64())), pa.array(list(keys), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["class_id", "label", "copies", "unit", "keys"])

    label = classes.schema["label"].dataType.simpleString()
    units = cut_lineage(
        classes.mapInArrow(keyed, f"class_id long, label {label}, copies long, unit array<double>, keys array<long>"), "vector-buckets"
    )
    members = units.select("class_id", "label", F.size("unit").alias("width"), F.posexplode("keys").alias("table", "key"))
    members = members.select("class_id", "table", F.xxhash64("label", "width", "table", "key").alias("bucket"))

    def compared(batches):
        cell = ["bucket", "cell_low", "cell_high"]
        for table in whole_groups(batches, cell, 16 * block):
            starts = group_starts(table, cell)
            ids, copies = table.column("class_id").to_numpy(), table.column("copies").to_numpy()
            number, side = table.column("table").to_numpy(), table.column("block").to_numpy()
            across = table.column("cell_low").to_numpy() != table.column("cell_high").to_numpy()
            widths = pa.compute.list_value_length(table.column("unit")).to_numpy()
            out = []
            for low, high in zip(starts, np.append(starts[1:], len(ids))):
                if high - low < 2:
                    continue
                part = table.slice(low, high - low)
                unit, keys = _matrix(part.column("unit"), int(widths[low])), _matrix(part.column("keys"), tables)
                left, right = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
                if across[low]:
                    wanted = side[low + left] != side[low + right]
                    left, right = left[wanted], right[wanted]
                first = (keys[left] == keys[right]).argmax(axis=1) == number[low]
                left, right = left[first], right[first]
                if len(left):
                    size = copies[low:high]
                    near = np.bincount(left, size[right], high - low) + np.bincount(right, size[left], high - low)
                    root = local_components(high - low, left, right)
                    own = ids[low:high]
                    out.append((own, own[root], near.astype(np.int64)))
            if out:
                own, root, near = map(np.concatenate, zip(*out))
                used = near > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[used]) for x in (own, root, near)], ["a", "b", "near"])

    payload = units.select("class_id", "copies", "unit", "keys")
    return bucket_cells(members, "bucket", "class_id", block, payload).mapInArrow(compared, "a long, b long, near long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, **search) -> DataFrame:
    """One row for each row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors are compared only within a label and only with vectors of the same
    length. Rows with a null label, and vectors that are null, empty, zero or hold a null or
    non-finite component, link with nothing. Equal vectors are compared once
    and count as often as they occur. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter(F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    grouped = usable.groupBy("label", F.col("embedding").alias("vector")).agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    classes = cut_lineage(grouped.withColumn("class_id", F.monotonically_increasing_id()), "vector-classes")
    found = cut_lineage(similar_vectors(classes.drop("first_id"), threshold, **search), "vector-links")
    near = found.groupBy(F.col("a").alias("class_id")).agg(F.sum("near").alias("near"))
    labels = connected_components(found.select("a", "b")).withColumnRenamed("node", "class_id")
    linked = classes.join(near, "class_id", "left").join(labels, "class_id", "left")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest")).filter("component is not null")
    result = linked.join(smallest, "component", "left").select(
        F.col("label").alias("_label"),
        "vector",
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        F.coalesce("smallest", "first_id").alias("component_id"),
    )
    rows = vectors.join(result, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("vector")), "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
