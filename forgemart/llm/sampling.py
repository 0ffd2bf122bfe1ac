"""Sample untruncated labelled texts for training, with size limits independent of the corpus."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.llm.expressions import sanitize_text
from forgemart.runtime import spool, create_summary_df, union_all


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> pa.Table:
    """Return a stratified sample with columns ``text`` and ``label`` (0 or 1).

    Each class is capped at ``max_documents`` and ``max_bytes``. Documents are sampled by a hash of
    their id and deduplicated by text. Texts that exceed the remaining byte budget are skipped.
    Other label values, null ids and labels with no matching document are ignored.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    valid_labels = valid_labels.withColumn("draw", F.xxhash64("doc_id"))
    sampled_labels = union_all(
        valid_labels.filter(valid_labels.label == label)
        .orderBy("draw")
        .limit(max_documents)
        for label in (0, 1)
    )
    texts = spool(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("label", sanitize_text().alias("text"))
        .distinct()
        .withColumn("draw", F.xxhash64("label", "text"))
    )

    bytes_by_label, selected_rows = Counter(), []
    text_sizes = texts.select("draw", "label", F.octet_length("text")).orderBy("draw")
    for sample_key, label, n_bytes in text_sizes.take(2 * max_documents):
        if bytes_by_label[label] + n_bytes <= max_bytes:
            bytes_by_label[label] += n_bytes
            selected_rows.append({"draw": sample_key})
    selected_keys = F.broadcast(
        create_summary_df(documents.sparkSession, selected_rows, "draw bigint")
    )
    return (
        texts.join(selected_keys, "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
        .drop_columns("draw")
    )
