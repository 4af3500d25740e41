"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Sketch each shingle set with a single hash function. Identical sets collapse into one *node*.
2. Similar sets share most of their sketch values, so each node is indexed only under its rarest
   values (prefix filtering). This keeps widely quoted passages from creating long posting lists.
3. Group nodes that share posting lists into *cells* of bounded size. Each task takes one or two
   cells, filters candidate pairs by their union sketches, and verifies the rest on the full sets.
4. Compare cells of the same neighbourhood along a tree first, which connects a large duplicate
   cluster at linear cost. Then process every posting list that still spans multiple components.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlane.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    doc_id,
    document_key,
    filter_by_keys,
    map_texts,
    checkpoint_and_cleanup,
    sanitized_text,
)
from coldlane.llm.shingles import SimilarityConfig, sketch_texts, find_spanning_edges
from coldlane.operators.graph import connected_components
from coldlane.session import shuffle_partitions

# Approximate cell capacity in nodes or shingles, whichever limit is reached first.
CELL_NODES = 400
CELL_SHINGLES = 250_000


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            id_columns = {name: batch[name] for name in (*DOCUMENT_KEY, "doc_id")}
            yield pa.record_batch(id_columns | sketch_texts(batch["text"], similarity))

    schema = (
        "doc_order long, text_hash long, doc_id long, "
        "n_shingles long, digest binary, sketch array<long>"
    )
    return map_texts(
        documents.select(*document_key(), doc_id(), sanitized_text()),
        sketch_batches,
        schema,
    )


def _build_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the values to index each node under (`listed`) and the most frequent of them (`top`).

    If a similar node can miss at most m of this node's sketch values, their rarest shared value
    is among the m + 1 rarest of both. Values that occur in only one sketch are not indexed.
    """
    postings = nodes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    value_counts = checkpoint_and_cleanup(
        postings.groupBy("value").count().where("count > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value"))).alias(
        "shared"
    )
    shared_values = (
        postings.join(value_counts, "value")
        .groupBy("node", "n_shingles")
        .agg(rarest_first)
    )
    sketch_size = similarity.sketch_size
    min_percent = similarity.min_percent
    n_shingles = F.col("n_shingles")
    # Small sets and their matches fit entirely in a sketch, so the bound is exact.
    max_misses = F.when(
        100 * n_shingles <= min_percent * sketch_size,
        F.floor(n_shingles * (100 - min_percent) / 100),
    )
    max_misses = max_misses.otherwise(similarity.allowed_misses)
    prefix_length = (
        max_misses + 1 - F.least(n_shingles, F.lit(sketch_size)) + F.size("shared")
    ).cast("int")
    return shared_values.where(prefix_length > 0).select(
        "node",
        "n_shingles",
        F.slice("shared.value", 1, prefix_length).alias("listed"),
        F.element_at("shared", prefix_length).alias("top"),
    )


def _assign_cells(node_prefixes: DataFrame, cell_nodes: int) -> DataFrame:
    """Assign each node a `cell`: one `part` of a `home` bucket shared by most of its matches."""
    postings = node_prefixes.select("node", "top", F.explode("listed").alias("value"))
    posting_stats = postings.groupBy("value").agg(
        F.max("top").alias("home"), F.count("*").alias("nodes")
    )
    posting_stats = checkpoint_and_cleanup(posting_stats.where("nodes > 1"))
    buckets = (
        postings.join(posting_stats, "value")
        .groupBy("node")
        .agg(F.max("home")["value"].alias("home"))
    )
    bucketed = checkpoint_and_cleanup(node_prefixes.join(buckets, "node"))
    load_factor = F.greatest(
        F.count("*") / cell_nodes, F.sum("n_shingles") / CELL_SHINGLES
    )
    cell_counts = checkpoint_and_cleanup(
        bucketed.groupBy("home").agg(F.ceil(load_factor).alias("parts"))
    )
    cell = F.struct("home", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    return bucketed.join(cell_counts, "home").select(
        "node", "listed", cell.alias("cell")
    )


def _tree_cell_pairs(members: DataFrame) -> DataFrame:
    """Pair each cell (`other`) with itself and with its parent in the same bucket (`one`)."""
    parent = F.col("cell").withField("part", F.shiftright("cell.part", 1))
    parent_and_self = F.explode(F.array_distinct(F.array(parent, "cell")))
    cells = members.select("cell").distinct()
    return cells.select(parent_and_self.alias("one"), F.col("cell").alias("other"))


def _unresolved_cell_pairs(members: DataFrame) -> DataFrame:
    """Return the cell pairs in which nodes of different components may share a posting list.

    At least one of any two such nodes is outside the list's largest component (`has_stray`).
    """
    postings = members.select("cell", "component", F.explode("listed").alias("value"))
    posting_counts = checkpoint_and_cleanup(
        postings.groupBy("value", "cell", "component").count()
    )
    component_sizes = posting_counts.groupBy("value", "component").agg(
        F.sum("count").alias("nodes")
    )
    posting_stats = component_sizes.groupBy("value").agg(
        F.max(F.struct("nodes", "component"))["component"].alias("largest"),
        F.count("*").alias("components"),
    )
    has_minority_node = F.bool_or(F.col("component") != F.col("largest")).alias(
        "has_stray"
    )
    cells = posting_counts.join(posting_stats.where("components > 1"), "value").groupBy(
        "value", "cell"
    )
    cells = checkpoint_and_cleanup(cells.agg(has_minority_node))
    minority_cells = cells.where("has_stray").select(
        "value", F.col("cell").alias("stray")
    )
    pair = F.least("cell", "stray").alias("one"), F.greatest("cell", "stray").alias(
        "other"
    )
    return cells.join(minority_cells, "value").select(*pair).distinct()


def _connected(
    members: DataFrame, cell_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `members` with components merged wherever a tile (cell pair) has a connecting edge."""
    cells = F.explode(F.array_distinct(F.array("one", "other")))
    tile_members = members.join(cell_pairs.withColumn("cell", cells), "cell").select(
        F.xxhash64("one").alias("tile_row"),
        F.xxhash64("other").alias("tile_column"),
        (F.col("cell") == F.col("one")).alias("side"),
        *("component", "listed", "sketch", "text"),
    )
    # Tiles are expensive to process for their size, so Spark must not coalesce their partitions.
    tile_keys = ["tile_row", "tile_column"]
    by_tile = tile_members.repartition(
        shuffle_partitions(members.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    edges = by_tile.applyInArrow(
        lambda table: find_spanning_edges(table, similarity), "a long, b long"
    )
    component_mapping = checkpoint_and_cleanup(
        connected_components(checkpoint_and_cleanup(edges)).toDF("component", "merged")
    )
    joined = members.join(component_mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _assign_representatives(
    documents: DataFrame, similarity: SimilarityConfig, cell_nodes: int
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, `doc_id`, `n_shingles` and representative (`leader`)."""
    sketches = checkpoint_and_cleanup(_compute_sketches(documents, similarity))
    document = F.struct(*DOCUMENT_KEY, "doc_id")
    shingle_sets = sketches.where("n_shingles > 0").groupBy("digest", "n_shingles")
    shingle_sets = shingle_sets.agg(
        F.min(document).alias("first"), F.first("sketch").alias("sketch")
    )
    nodes = checkpoint_and_cleanup(
        shingle_sets.withColumn("node", F.monotonically_increasing_id())
    )
    cells = _assign_cells(
        checkpoint_and_cleanup(_build_postings(nodes, similarity)), cell_nodes
    )
    members = cells.join(nodes.select("node", "sketch", "first.*"), "node")
    members = members.join(
        documents.select(*document_key(), sanitized_text()), DOCUMENT_KEY
    )
    members = checkpoint_and_cleanup(
        members.dropDuplicates(DOCUMENT_KEY).withColumn("component", F.col("node"))
    )
    tree_pairs = _tree_cell_pairs(members)
    members = checkpoint_and_cleanup(_connected(members, tree_pairs, similarity))
    members = _connected(
        members, _unresolved_cell_pairs(members).subtract(tree_pairs), similarity
    )
    members = checkpoint_and_cleanup(
        members.select("node", "component", document.alias("first"))
    )
    groups = checkpoint_and_cleanup(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    labeled_nodes = nodes.join(
        members.join(groups, "component").select("node", "leader"), "node", "left"
    )
    representatives = labeled_nodes.select(
        "digest", F.coalesce("leader", "first").alias("leader")
    )
    representative = F.coalesce("leader", document).alias("leader")
    return sketches.join(representatives, "digest", "left").select(
        *DOCUMENT_KEY, "doc_id", "n_shingles", representative
    )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_nodes: int = CELL_NODES,
) -> DataFrame:
    """Group near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id connected to the row, directly or transitively, and `kept`
    is true if that is the row's own id. A null id represents a group only if all its ids are null.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle
    counts as one shingle. Null, empty and blank texts have no shingles and match nothing.
    Other columns are dropped. `cell_nodes` does not affect the result.
    """
    representative_id = F.col("leader.doc_id")
    return _assign_representatives(documents, similarity, cell_nodes).select(
        "doc_id",
        "n_shingles",
        representative_id.alias("component_id"),
        representative_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each near-duplicate group.

    Documents without words are all retained.
    """
    assignments = _assign_representatives(documents, similarity, CELL_NODES)
    representatives = assignments.where(
        F.struct(*DOCUMENT_KEY) == F.col("leader").dropFields("doc_id")
    )
    return filter_by_keys(
        documents,
        checkpoint_and_cleanup(representatives.select(*DOCUMENT_KEY).distinct()),
        once=True,
    )
