"""Predefined queries that run the corpus operators on the tables in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemart.llm import bpe, language, near_dedup, packing, pii, quality, toxicity
from forgemart.llm.inputs import (
    held_out,
    read_documents,
    tokenizer_file,
    training_labels,
)
from forgemart.llm.pii_labelers import PII_KINDS
from forgemart.llm.superminhash import SimilarityConfig


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return bpe.encode(read_documents(spark, input_dir), ranks, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and return each document's score and spans."""
    documents = read_documents(spark, input_dir)
    model = toxicity.fit_toxicity(documents, training_labels(spark, input_dir))
    return _with_fold(toxicity.score_documents(documents, model))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the filters."""
    return quality.evaluate_documents(read_documents(spark, input_dir))


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each chunk's position."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    return packing.pack_documents(
        read_documents(spark, input_dir), tokenizer, with_ids=False
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base PII kinds."""

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.format_string("%s:%d:%d", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return pii.find_personal_data(read_documents(spark, input_dir)).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in PII_KINDS
            if kind.is_base
        ),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each document's language using n-gram filters built from the training split."""
    documents = read_documents(spark, input_dir)
    filters = language.fit_languages(documents.filter(~held_out()))
    return _with_fold(language.identify_languages(documents, filters))


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.85 on three-word shingles)."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_dedup.near_duplicate_groups(read_documents(spark, input_dir), config)


def _with_fold(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "doc_id", held_out().alias("held_out"), *predictions.columns[1:]
    )
