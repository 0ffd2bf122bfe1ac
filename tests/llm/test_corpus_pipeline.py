import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from forgemart.llm.inputs import read_table
from forgemart.runtime import spool
from tests.llm.corpus import documents, edge_case_documents


def test_export_applies_all_stages_and_packs_all_chunks(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    corpus_pipeline.export(spark, data_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, data_dir, "documents").dtypes for df in stage_dfs
    )
    non_toxic, high_quality, deduped, masked = (
        dict(df["doc_id", "text"].collect()) for df in stage_dfs
    )
    assert set(non_toxic) > set(high_quality) > set(deduped) == set(masked)

    labels = read_table(spark, data_dir, "labels").collect()
    clean_ids, toxic_ids = (
        {row.doc_id for row in labels if row.toxic == label} for label in (0, 1)
    )
    assert len(clean_ids & set(non_toxic)) > 0.98 * len(clean_ids)
    assert len(toxic_ids & set(non_toxic)) < 0.2 * len(toxic_ids)
    assert len(set(deduped.values())) == len(deduped)
    assert "@" in "".join(deduped.values()) and "@" not in "".join(masked.values())
    assert stage_dfs[-1].filter("n_chars <> length(text)").isEmpty()

    chunks = corpus_pipeline.pack_sequences(spark, stage_dfs[-1], data_dir).collect()
    sequences = dict(
        spark.read.parquet(f"{tmp_path}/sequences")["sequence_id", "ids"].collect()
    )
    assert {chunk.doc_id for chunk in chunks} == set(masked)
    assert sum(map(len, sequences.values())) == 4 * sum(
        chunk.length for chunk in chunks
    )
    for chunk in chunks:
        id_bytes = sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
        assert zlib.crc32(id_bytes) == chunk.ids_crc32


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, data_root):
    df = input_df = edge_case_documents(spark).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == input_df.columns
        df = spool(stage(spark, df, f"{data_root}/sf0.001"))
    packed_doc_ids = [
        row.doc_id for row in df.filter("piece = 0").orderBy("doc_id").collect()
    ]
    assert packed_doc_ids == [None, -(2**63), 13, 50, 2**63 - 1]


def test_empty_input_produces_no_chunks(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(0).selectExpr("id AS doc_id", "0 AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).select("sequence_id").isEmpty()
