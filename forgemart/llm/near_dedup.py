"""Near-duplicate detection using SuperMinHash LSH banding, verified by exact Jaccard similarity.

1. Sketch every text in one scan. Texts with identical shingle sets collapse into one node,
   identified by their lowest id.
2. Nodes with a matching band share a bucket, and each bucket has a hub. Compare each node with its
   most frequent hub, then with any of its other hubs that are not yet in its component, so that n
   near-duplicates cost about n comparisons.
3. A bucket is unresolved if its nodes span several components. An exact prefix filter finds all
   edges between those components without generating pairs within a component.
4. Union-find merges the verified edges into connected components.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgemart.llm.batches import map_slices
from forgemart.llm.expressions import sanitize_text
from forgemart.llm.joins import semi_join_keys, anti_join_keys
from forgemart.llm.superminhash import SKETCH_FIELDS, SimilarityConfig
from forgemart.llm.union_find import connected_components
from forgemart.operators.joins import lookup
from forgemart.runtime import spool

# Limit the slice size: each shingle of a short text holds a signature slot permutation in memory.
SKETCH_SLICE_BYTES = 1 << 20
# Shingles in the prefixes of more nodes than this are salted across tasks to reduce skew.
NODES_PER_SALT = 64


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the lowest id in the document's connected component, and that document is
    the one kept. The similarity threshold is inclusive. Null texts and texts without words match
    nothing. Rows with a null id also match nothing and are kept with a null component id. Rows that
    share an id are treated as copies of one document. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    sketch = map_slices(
        sanitize_text(), similarity.sketches, SKETCH_FIELDS, SKETCH_SLICE_BYTES
    )
    sketches = spool(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    nodes = spool(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    )
    members = _shared_buckets(nodes)
    centrality = spool(
        members.groupBy("node").agg(F.sum("n_members").alias("centrality"))
    )
    sets = _compute_shingle_sets(texts, centrality.select("node"), similarity)

    def merge_components(components: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(
            _confirmed(pairs, sets, similarity.ratio).union(components.toDF("a", "b"))
        )

    hub_pairs = _hub_pairs(members, centrality)
    top_hub_pairs = hub_pairs.groupBy("a").agg(
        F.max(F.struct("count", "b"))["b"].alias("b")
    )
    components = connected_components(_confirmed(top_hub_pairs, sets, similarity.ratio))
    components = merge_components(
        components, _filter_unconnected_pairs(hub_pairs, components)
    )
    unresolved = sets.join(_nodes_in_unresolved_buckets(members, components), "node")
    components = merge_components(
        components,
        _cross_component_pairs(_prefix_shingles(unresolved, similarity.ratio)),
    )

    digest_components = _with_component(nodes, components).select("digest", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return lookup(sketches.drop("bands"), digest_components, "digest").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the kept document of each component with all columns, deduplicating repeated rows."""
    duplicates = spool(
        near_duplicate_groups(documents, similarity)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("doc_id IS NOT NULL AND (NOT kept OR n_rows > 1)")
    )
    unique_docs = anti_join_keys(
        documents, F.col("doc_id"), duplicates.select("doc_id")
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = semi_join_keys(documents, F.col("doc_id"), repeated_ids)
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return spool(lookup(members, bucket_sizes, "bucket", "inner"))


def _compute_shingle_sets(
    texts: DataFrame, node_ids: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for the given nodes only, as the sets are larger than their texts."""
    node_texts = semi_join_keys(texts, F.col("doc_id"), node_ids)
    node_texts = node_texts.groupBy(F.col("doc_id").alias("node")).agg(
        F.max("text").alias("text")
    )
    shingles = map_slices(sanitize_text(), similarity.shingles, "array<bigint>")
    return spool(node_texts.select("node", shingles.alias("shingles")))


def _hub_pairs(members: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pair nodes with each bucket's hub: its highest-centrality node, the likeliest original."""
    hub = F.max(F.struct("centrality", "node"))["node"].alias("b")
    hubs = lookup(members, centrality, "node", "inner").groupBy("bucket").agg(hub)
    pairs = lookup(members, hubs, "bucket", "inner").selectExpr("node AS a", "b")
    return spool(pairs.filter("a <> b").groupBy("a", "b").count())


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = lookup(pairs, components.toDF(side, f"group_{side}"), side)
    return pairs.filter("coalesce(group_a, a) <> coalesce(group_b, b)").select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    for side in "ab":
        pairs = lookup(pairs, sets.toDF(side, f"set_{side}"), side, "inner")
    overlap = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    total_size = F.size("set_a").cast("long") + F.size("set_b")
    is_match = (
        ratio.numerator + ratio.denominator
    ) * overlap >= ratio.numerator * total_size
    return pairs.filter(is_match).select("a", "b")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(rows, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )


def _nodes_in_unresolved_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return nodes in buckets that span components. Two-node buckets are already resolved."""
    labeled = _with_component(members.filter("n_members > 2"), components)
    is_unresolved = (F.min("component") < F.max("component")).alias("is_open")
    unresolved_buckets = (
        labeled.groupBy("bucket").agg(is_unresolved).filter("is_open").select("bucket")
    )
    unresolved_members = lookup(labeled, unresolved_buckets, "bucket", "left_semi")
    return unresolved_members.select("node", "component").distinct()


def _prefix_shingles(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each set's prefix shingles for prefix filtering (Xiao, Wang, Lin and Yu, 2008).

    All sets use one global order, rarest shingle first. The overlap of two sets is at most the
    length of either suffix starting at their first common shingle. This bounds the size of a set
    that can first match at a given shingle, and beyond a short prefix no set is small enough.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select(
        "node", "component", size, F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        F.min("size").alias("smallest"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "shingle"
    )
    suffix_length = F.row_number().over(frequency_window).cast("long")
    numerator, denominator = ratio.as_integer_ratio()
    return spool(
        lookup(postings, shingle_stats.filter("frequency > 1"), "shingle", "inner")
        .withColumn("left", suffix_length)
        .withColumn(
            "max_partner",
            F.expr(f"left * {numerator + denominator} DIV {numerator} - size"),
        )
        .filter(
            f"crosses AND smallest <= max_partner AND {numerator} * size <= {denominator} * max_partner"
        )
        .select("shingle", "node", "component", "size", "max_partner")
    )


def _cross_component_pairs(prefixes: DataFrame) -> DataFrame:
    """Return cross-component node pairs that share a prefix shingle and pass the size filter.

    Only nodes outside a shingle's largest component probe for matches.
    """
    component_sizes = prefixes.groupBy("shingle", "component").count()
    shingle_stats = component_sizes.groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.ceil(F.sum("count") / NODES_PER_SALT).alias("salts"),
    )
    prefixes = spool(lookup(prefixes, shingle_stats, "shingle", "inner"))
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    probes = prefixes.filter("component <> largest")
    probes = probes.select(
        "shingle", F.struct(*prefixes.columns).alias("seeker"), exploded_salt
    )
    salted = prefixes.withColumn("salt", F.pmod(F.xxhash64("node"), "salts"))
    join_condition = F.expr(
        "(component = largest OR component < seeker.component)"
        " AND size <= seeker.max_partner AND seeker.size <= max_partner"
    )
    pairs = lookup(
        salted, probes, ["shingle", "salt"], "inner", condition=join_condition
    )
    return pairs.selectExpr("seeker.node AS a", "node AS b").distinct()
