"""Iterative message passing over a bipartite graph.

Nodes are assigned numeric IDs and the edges are partitioned once. Each iteration then shuffles only
numeric node values; the edges are never reshuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemart.operators.joins import lookup
from forgemart.operators.skew import find_hot_keys
from forgemart.runtime import checkpoint, run_in_parallel, clone_session, spool

ITERATIONS_PER_CHECKPOINT = 4
# Edges per task: idle cores are used above the minimum, and extra waves of tasks above the maximum.
MIN_LINKS_PER_TASK = 20_000
MAX_LINKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Bipartite:
    """A bipartite graph: two node tables (``name``, ``degree``, ``node`` ID) and an edge table.

    Left node IDs increase in name order.
    """

    left: DataFrame
    right: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, pairs: DataFrame) -> "Bipartite":
        """Build a graph from distinct (left name, right name) pairs, ideally checkpointed."""
        left_degrees, right_degrees = (
            pairs.groupBy(F.col(side).alias("name")).agg(F.count("*").alias("degree"))
            for side in pairs.columns
        )
        # Sorting keeps the IDs deterministic on task retry; materializing keeps them stable afterwards.
        indexed = (
            degrees.withColumn("node", F.monotonically_increasing_id())
            for degrees in (
                left_degrees.orderBy("name"),
                right_degrees.sortWithinPartitions("name"),
            )
        )
        left, right = run_in_parallel(
            pairs.sparkSession, (partial(spool, df) for df in indexed)
        )

        edges = pairs.toDF("left_name", "right_name")
        for side, nodes in (("left", left), ("right", right)):
            endpoints = nodes.toDF(f"{side}_name", f"{side}_degree", side)
            edges = lookup(edges, endpoints, f"{side}_name", "inner").drop(
                f"{side}_name"
            )
        return cls(left, right, edges)

    def round_trips(
        self, values: DataFrame, aggregate: Callable[[DataFrame], DataFrame], trips: int
    ) -> DataFrame:
        """Return the ``value`` of each left ``node`` after ``trips`` left-right-left iterations.

        In each direction, every edge sends one message with the destination ``node``, its
        ``is_left`` flag, and the source's ``value`` and ``degree``. ``aggregate`` reduces the
        messages to one ``value`` per ``node``.
        """
        spark = values.sparkSession
        iteration_spark = _create_iteration_session(
            spark, self.left.agg(F.sum("degree")).first()[0] or 0
        )
        spool_jobs = (
            partial(spool, df, iteration_spark) for df in (self.links, values)
        )
        edges, values = run_in_parallel(spark, spool_jobs)
        directions = [
            _DirectedEdges(edges, "left", "right"),
            _DirectedEdges(edges, "right", "left"),
        ]
        try:
            for iteration in range(trips):
                if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                    values = checkpoint(values)
                for direction in directions:
                    values = aggregate(direction.messages(values))
            return spool(values, spark)
        finally:
            for direction in directions:
                direction.links.unpersist()


class _DirectedEdges:
    """The cached edges for one direction, partitioned and sorted by source node.

    The edges of a hot source node are salted across all partitions, and its value is replicated to
    each. Partitions lost with an executor are recomputed from the materialized edges.
    """

    def __init__(self, edges: DataFrame, src: str, dst: str):
        edges = edges.selectExpr(
            f"`{src}` AS node", f"`{dst}` AS receiver", f"{src}_degree AS degree"
        )
        self._key, self._salts = ["node"], None
        if hot_keys := find_hot_keys(edges, self._key):
            num_partitions = int(
                edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            num_salts = F.when(hot_keys.match(), num_partitions).otherwise(1)
            edges = edges.withColumn("salt", F.pmod(F.hash("receiver"), num_salts))
            self._key = ["node", "salt"]
            self._salts = F.sequence(F.lit(0), num_salts - 1)
        self._is_left = dst == "left"
        self.links = (
            edges.repartition(*self._key).sortWithinPartitions(*self._key).persist()
        )

    def messages(self, values: DataFrame) -> DataFrame:
        if self._salts is not None:
            values = values.withColumn("salt", F.explode(self._salts))
        return self.links.join(values, self._key).selectExpr(
            "receiver AS node", f"{self._is_left} AS is_left", "value", "degree"
        )


def _create_iteration_session(spark: SparkSession, num_edges: int) -> SparkSession:
    """Create a session in which all iterations use the same static plan and reuse generated code.

    In every stage, each task reports metrics for the whole plan, however few edges it processes.
    To limit that overhead, use at most one task per core until tasks reach ``MAX_LINKS_PER_TASK``,
    and never more than the session's shuffle partition count.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    waves = 1 + num_edges // (cores * MAX_LINKS_PER_TASK)
    num_tasks = min(num_partitions, 2 + num_edges // MIN_LINKS_PER_TASK, waves * cores)
    settings = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return clone_session(spark, settings)
