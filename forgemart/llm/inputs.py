"""Read corpus tables from an input directory and define the holdout set excluded from training."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemart.runtime import repartition_small_scan
from forgemart.sources.datasets import dataset_path


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(input_dir, name))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few files to use all cores."""
    return repartition_small_scan(read_table(spark, input_dir, "documents"))


def held_out() -> Column:
    """Return a predicate matching the fixed third of document ids reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "labels").filter(~held_out())


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
