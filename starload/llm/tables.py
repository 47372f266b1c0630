"""Readers for corpus tables, stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``labels`` table as (doc_id, grade) rows for training a severity model."""
    labels = read_corpus_table(spark, tables_dir, "labels")
    return labels.select("doc_id", col("toxic").alias("grade"))
