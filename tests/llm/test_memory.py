import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from forgemart.llm import toxicity
from forgemart.llm.batches import SLICE_BYTES, map_slices
from forgemart.llm.inputs import read_table, training_labels
from forgemart.llm.memory import SMALL_BUFFER_CONFIG, use_small_buffers

BATCH_BYTES, VECTORED_READS = SMALL_BUFFER_CONFIG


def test_user_config_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES, "5m")
    session.conf.set(f"spark.hadoop.{VECTORED_READS}", "true")
    use_small_buffers(session)
    assert session.conf.get(BATCH_BYTES) == "5m"
    assert session.conf.get(VECTORED_READS, None) is None


def test_batch_fits_in_slice_and_oversized_text_is_not_split(spark):
    session = spark.newSession()
    use_small_buffers(session)
    df = session.range(2000, numPartitions=1)

    batch_bytes_udf = F.arrow_udf(
        lambda texts: pa.repeat(texts.nbytes, len(texts)), "long"
    )
    sizes_df = df.select(batch_bytes_udf(F.lpad("id", 4000, "x")).alias("bytes"))
    assert SLICE_BYTES / 2 < sizes_df.agg(F.max("bytes")).first()[0] <= SLICE_BYTES

    text = F.repeat(F.lit("x"), F.when(F.col("id") == 7, 3 * SLICE_BYTES).otherwise(1))
    lengths_df = df.select(map_slices(text, pc.binary_length, "int").alias("bytes"))
    assert lengths_df.agg(F.sum("bytes")).first()[0] == 3 * SLICE_BYTES + 1999


def test_fit_releases_memory_after_freeing_training_data(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.01"
    baseline_bytes = pa.total_allocated_bytes()
    retained_bytes = []
    monkeypatch.setattr(
        toxicity,
        "release_freed_memory",
        lambda: retained_bytes.append(pa.total_allocated_bytes() - baseline_bytes),
    )
    toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    assert len(retained_bytes) == 1 and retained_bytes[0] < 64 * 1024
