"""Process raw documents into packed training sequences in five ``forgemart.llm`` stages.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All stages
except the last preserve the input columns, including any extra ones. Empty input produces empty
output. Stages can run independently, so each one applies the small buffer settings from
``forgemart.llm.memory`` to the session.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemart.llm import near_dedup, packing, pii, quality, toxicity
from forgemart.llm.inputs import read_table, tokenizer_file, training_labels
from forgemart.llm.memory import use_small_buffers
from forgemart.runtime import scratch_folder, scratch_scope, repartition_small_scan
from forgemart.session import build_session

TOKENIZER = "byte_bpe_50k.json"
# Executor heaps are fully grown by the last stage, leaving little memory for Python workers.
CACHE_BYTES = 12 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7, using a model fit on the labelled data in ``sf_dir``.

    Each row is scored on its text only. Null text is treated as an empty string.
    """
    use_small_buffers(spark)
    training_docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(training_docs, training_labels(spark, sf_dir))
    return toxicity.drop_toxic(repartition_small_scan(docs), model)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short or repetitive texts, and all documents from rejected sources.

    Rows with a null source are evaluated individually. Duplicate rows get the same result.
    """
    use_small_buffers(spark)
    return quality.filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Duplicate rows are kept once. Rows with no id or no words are not clustered and are always kept.
    """
    use_small_buffers(spark)
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, preserving all rows and null values."""
    use_small_buffers(spark)
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of up to 2048 tokens.

    Every row is packed. Null or empty text produces a single end-of-document token.
    """
    use_small_buffers(spark)
    tokenizer = tokenizer_file(TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer, with_ids=False, memo_bytes=CACHE_BYTES
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return each chunk's packed position."""
    return _run_stages(STAGES, spark, sf_dir, scratch_folder(spark))


def export(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write each filtering stage's documents to ``output``, and the token ids to ``sequences``."""
    docs = _run_stages(STAGES[:-1], spark, sf_dir, output)
    packed = packing.pack_documents(
        docs, tokenizer_file(TOKENIZER), memo_bytes=CACHE_BYTES
    )
    packing.assemble_sequences(packed).write.parquet(f"{output}/sequences")


def _run_stages(
    stages: list, spark: SparkSession, sf_dir: str, output: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=export.__doc__)
    parser.add_argument("input", help="the folder with the tables documents and labels")
    parser.add_argument("output", help="a new folder for the results")
    arguments = parser.parse_args()
    export(build_session(), arguments.input, arguments.output)
