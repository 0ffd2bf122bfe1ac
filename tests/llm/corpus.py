"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "a bands count counts digest evidence found host ids kept key label length node offset piece "
    "pieces rank result row row_key score sketch spans"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "12345 67890",
    "It's  THEY'RE 'll ''s \n\n  'd\t've ",
    "na\xefve Stra\xdfe 日本語の文\xa0\xa0x　 y  z \U0001f600\U0001f600 é İ",
    "nul\x00inside <|endoftext|> after",
    "same line\nsame line\n\n \nsame line\r\nother | # * <b>",
    "la la la la la la",
    "a" * 20_000,
    "7" * 20_000,
    generate_text(0, 40_000),
]
# Includes a duplicate row, two null IDs, and the minimum and maximum int64 IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text(1, 80))] * 2,
    (None, generate_text(2, 80)),
    (None, None),
    (2**63 - 1, generate_text(3, 80)),
    (-(2**63), generate_text(4, 80)),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(2)


def edge_case_documents(spark: SparkSession, extra_rows=()) -> DataFrame:
    df = documents(spark, [*EDGE_CASE_ROWS, *extra_rows])
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
