"""Documents to packed training sequences, stage by stage.

Each stage works on all that the one before kept. Its result is written as a
Parquet table in the shared folder and read again, so a stage that fails or loses an executor never
repeats earlier ones. All stages but the last return the columns of the documents.
The stages set the session's Arrow batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashcast.llm import exact_dedup, language, mixing, packing, simhash
from cashcast.sources.tables import read_table
from cashcast.storage import cut_lineage


#: Rows sent to Python at once. They hold whole texts, so the default of 10,000 would cost workers much memory.
ROWS_PER_BATCH = 1000


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the labelled ones teach; null texts, texts without letters and far outliers go."""
    _small_batches(spark)
    return language.identify_language(docs).filter("not rejected").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose text is the same but for white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group connected by SimHash fingerprints up to three bits apart."""
    _small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 4096 tokens."""
    _small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("known language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_fingerprints),
    ("source mix", weighted_mix),
    ("sequences", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
