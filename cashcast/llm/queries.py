"""One job per operator over the stored tables, each a function (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm import embedding_dedup, exact_dedup, language, licenses, main_text, mixing, packing, personal_data, simhash, top_k, warc
