"""Pack document pieces into as few training sequences as possible, without splitting them.

Spark computes a histogram of piece lengths, with at most ``capacity`` entries. It is solved as a
single bin-packing instance, so no space is wasted at partition boundaries. Spark then ranks the
pieces of each length and joins them to their placements.
"""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemart.llm.arrays import CACHE_BYTES
from forgemart.llm.bin_packing import pack_bins
from forgemart.llm.pieces import tokenize_into_pieces
from forgemart.runtime import spool, create_summary_df

ADDED_COLUMNS = ("sequence_id", "offset", "by_reduction")
LAYOUT_SCHEMA = (
    "length bigint, first_bin bigint, n_bins bigint, per_bin bigint, offset bigint, "
    "by_reduction boolean, first_rank bigint"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    with_ids: bool = True,
    memo_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenize, split and pack documents.

    See ``tokenize_into_pieces`` and ``pack_pieces`` for output columns and edge cases. Each piece
    also gets the checksum ``ids_crc32``. If ``with_ids`` is false, the result is a manifest: the
    token ids are dropped, so they are neither stored nor shuffled.
    """
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, capacity, eos_token_id, memo_bytes
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(pieces if with_ids else pieces.drop("ids"), capacity)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. ``by_reduction`` marks
    sequences fixed as provably part of an optimal packing rather than filled by best fit.

    Other columns pass through unless their names collide with an added column. Duplicate rows are
    placed separately, and ties in length are broken by a hash of the id. Empty input yields empty
    output. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces = spool(pieces.drop(*ADDED_COLUMNS))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    placed_counts, layout_rows = Counter(), []
    for placement in pack_bins(histogram, capacity):
        layout_rows.append(
            placement._asdict() | {"first_rank": placed_counts[placement.length]}
        )
        placed_counts[placement.length] += placement.n_bins * placement.per_bin
    layout = F.broadcast(
        create_summary_df(pieces.sparkSession, layout_rows, LAYOUT_SCHEMA)
    )
    return (
        _rank_within_length(pieces)
        .join(layout, "length")
        .filter("rank >= first_rank AND rank < first_rank + n_bins * per_bin")
        .selectExpr(
            "row.*",
            "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
            "offset + (rank - first_rank) % per_bin * length AS offset",
            "by_reduction",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id``, ``length``, ``doc_ids`` and concatenated ``ids`` per sequence."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("p")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("p.doc_id").alias("doc_ids"),
        F.aggregate("p.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting across all partitions to avoid skew."""
    n_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_salts))
    salted = pieces.select("length", salt.alias("salt"), F.struct("*").alias("row"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    offsets = counts.select(
        "length", "salt", (running_count - F.col("count")).alias("earlier")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("earlier") + F.row_number().over(salt_window) - 1
    return salted.join(offsets, ["length", "salt"]).select(
        "length", "row", rank.alias("rank")
    )
