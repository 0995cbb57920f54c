"""Mix sources to target weights: seeded random order, distributed prefix sums, a cut at each source's budget.

Every document gets a hash-random key. Key ranges cut each source into about
as many buckets as a bucket holds rows, so a source of any size spreads over
many tasks: sums by bucket give each bucket's start, and a window inside the
bucket gives each document's place in its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.operators.joins import join_small
from cashcast.storage import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 7
WORD = r"[^\x20\x09-\x0D]+"


def order_key(seed: int = SEED):
    """The document's random place in its source, the same in every run."""
    return F.xxhash64(F.lit(seed), "doc_id")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code point order, null last, take the weights in turn. All words are shared by weight; a
    source stops at ``max_epochs`` times its size and its excess goes to the
    others by weight. Ordered by size over weight, the sources that stop come first, so running
    sums give the share of the rest at once.
    """
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    before = everything.orderBy("fill", "number").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("number", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("fill", F.col("most") / F.col("weight"))
        .withColumn("words_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("words_left") / F.col("weight_left"))
        .withColumn("open", F.when(F.col("fill") > F.col("level"), F.struct("fill", "number", "level")))
        .withColumn("share", F.min("open").over(everything)["level"] * F.col("weight"))
        .select("source", "source_size", F.when(F.col("open").isNull(), F.col("most")).otherwise(F.col("share")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row for each row of ``docs``: doc_id, source, size, source_size, target, taken, order_key.

    ``taken`` counts the words the mix takes from the document: its size for
    every full pass over the source, and in the last pass its size, nothing, or the part up to
    the budget. A source's ``taken`` adds up to its rounded target.
    Null texts have size 0; a null source is a source of its own. Rows that
    repeat a doc_id count each.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = cut_lineage(docs.select("doc_id", "source", words.alias("size"), order_key(seed).alias("order_key")), "document-sizes")
    bits = (sized.count().bit_length() + 1) // 2
    bucketed = sized.withColumn("bucket", F.shiftrightunsigned("order_key", 64 - bits)) if bits else sized.withColumn("bucket", F.lit(0))
    buckets = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("source", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("bucket_start"))
    inside = Window.partitionBy("source", "bucket").orderBy("order_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = bucketed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    starts, targets = (t.withColumnRenamed("source", "_source") for t in (starts, targets))
    same = F.col("source").eqNullSafe(F.col("_source"))
    placed = placed.join(starts.withColumnRenamed("bucket", "_bucket"), same & (F.col("bucket") == F.col("_bucket"))).drop("_source", "_bucket")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = budget - passes * F.col("source_size") - F.col("bucket_start") - F.col("inside")
    return join_small(placed, targets, same, "inner").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", last))).cast("long").alias("taken"),
        "order_key",
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix with all columns of ``docs``, each as often as the mix takes it.

    The document at a source's cut gives its first words up to the budget, so a source's words add up to its
    rounded target; ``n_chars``, if there, follows the text. Texts are not shuffled but for the
    documents at a cut: each source's full passes and the key at which its last pass
    ends decide for every row where it is read. Documents without words are taken like their neighbours in the order.
    """
    mix = cut_lineage(mix_sources(docs, **settings), "mix")
    order = lambda key: key.bitwiseXOR(F.lit(-(2**63)))
    passes = F.floor(F.round("target").cast("long") / F.col("source_size"))
    last = mix.filter("size > 0").select("source", passes.alias("passes"), order(F.col("order_key")).alias("key"), (F.col("taken") - passes * F.col("size")).alias("words"))
    by_key = last.groupBy("source", "passes", "key").agg(F.sum("words").alias("words"))
    end = F.max(F.when(F.col("words") > 0, F.struct("key", "words")))
    cuts = by_key.groupBy(F.col("source").alias("_source"), F.col("passes").alias("_passes")).agg(end.alias("_end"))
    keyed = docs.withColumn("_key", order(order_key(settings.get("seed", SEED))))
    placed = join_small(keyed, cuts, F.col("source").eqNullSafe(F.col("_source")), "inner")
    copies = F.col("_passes") + F.coalesce(F.col("_key") < F.col("_end")["key"], F.lit(False)).cast("int")
    whole = placed.withColumn("_copies", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(*docs.columns)

    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    earlier = Window.partitionBy("_source").orderBy("doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    at_cut = placed.filter(F.col("_key") == F.col("_end")["key"]).withColumn("_size", size)
    at_cut = at_cut.withColumn("_left", F.col("_end")["words"] - F.coalesce(F.sum("_size").over(earlier), F.lit(0))).filter("_left > 0")
    spaced_words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    first_words = F.array_join(F.slice(spaced_words, F.lit(1), F.col("_left").cast("int")), "")
    part = at_cut.withColumn("text", F.when(F.col("_left") < F.col("_size"), first_words).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kept = F.when(F.col("_left") < F.col("_size"), F.char_length("text")).otherwise(F.col("n_chars"))
        part = part.withColumn("n_chars", kept.cast(docs.schema["n_chars"].dataType))
    return whole.unionByName(part.select(*docs.columns))
