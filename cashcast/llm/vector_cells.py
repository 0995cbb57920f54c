"""Integer vectors, and cells that bring blocks of them together with blocks of query vectors.

Comparing every query with every row is spread over tasks of bounded size: rows and queries are dealt to blocks by
their ids, and a cell holds one block of each. What is shuffled is each row once per block of queries and each query
once per block of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.storage import cut_lineage

#: Components are counted in steps of 1/256.
SCALE = 256

#: Largest inner product of two quantised vectors, so that scores and small multiples of them fit 64 bits.
LARGEST_SCORE = 2.0**58


def quantised(vectors: DataFrame, *others: str, scale: int = SCALE) -> DataFrame:
    """(vec_id, steps, and the columns ``others``), steps holding floor(scale * x) for every component x.

    Rows with a null id or vector, or a null or non-finite component, are left out. Of rows with the same id the one with
    the smallest values counts. Components so large that scores could pass 2^58 are cut to the largest safe value.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    most = F.floor(F.sqrt(F.lit(LARGEST_SCORE) / F.greatest(F.size("embedding"), F.lit(1))))
    steps = F.transform("embedding", lambda x: F.greatest(-most, F.least(most, F.floor(x.cast("double") * scale))).cast("int"))
    usable = vectors.filter(F.col("vec_id").isNotNull() & ~bad).select(F.col("vec_id").cast("long"), steps.alias("steps"), *others)
    first = F.min(F.struct(*others, "steps")).alias("first")
    return cut_lineage(usable.groupBy("vec_id").agg(first).select("vec_id", "first.*"), "quantised-vectors")


def cells(rows: DataFrame, queries: DataFrame, rows_per_cell: int, queries_per_cell: int, *within: str):
    """Groups, each with a block of ``rows`` and a block of ``queries`` (marked by ``is_query``) of one vector length.

    ``within`` names columns of both tables that rows and queries must share to meet.
    """
    row_blocks, query_blocks = (max(1, -(-table.count() // most)) for table, most in ((rows, rows_per_cell), (queries, queries_per_cell)))

    def dealt(blocks: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = rows.select("*", F.lit(False).alias("is_query"), dealt(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    right = queries.select("*", F.lit(True).alias("is_query"), every(row_blocks).alias("row_block"), dealt(query_blocks).alias("query_block"))
    both = left.unionByName(right, allowMissingColumns=True).withColumn("width", F.size("steps"))
    return both.groupBy(*within, "width", "row_block", "query_block")


def split_cell(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The rows of a cell, in order of their ids, and its queries."""
    asked = table.column("is_query")
    return table.filter(pc.invert(asked)).sort_by("vec_id"), table.filter(asked)


def matrix(table: pa.Table) -> np.ndarray:
    """The quantised vectors of a table of equally long ones."""
    steps = table.column("steps").combine_chunks()
    return steps.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(table.num_rows, -1)
