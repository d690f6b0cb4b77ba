"""Near-duplicate detection: a Jaccard similarity self-join on word shingles, using an LSH forest.

1. Deduplicate identical texts and compute the LSH forest labels of each distinct text.
2. Sort all labels once to build the tries. A text that shares no sufficiently long prefix with a
   neighbor cannot have a match, so it is filtered out.
3. Search upward from the leaves. After each pass, estimate recall from the similarities of the
   matches found, and shorten the prefixes as needed to reach the target recall.
4. Verify each candidate pair on its full shingle sets, and group the matches (links) into classes
   using connected components.

Candidate pairs are never materialized. Texts are partitioned into bounded-size blocks that keep
neighbors together, and a *tile* is a pair of blocks that share a trie node. Each pair of texts
belongs to one tile, so it is counted once no matter how many trees it collides in, and a skewed
node is spread across many tasks.

A large group of near-identical texts would still need a tile for every pair of its blocks. To avoid
this, each text is first verified once against the group's consensus. Texts close enough to it form
a *core*, whose members are all guaranteed to match: their links are counted directly, and no tiles
are generated within a core. Only texts outside a core are compared pairwise with their candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casemart.llm.frames import pack_rows, unpack_rows, use_small_batches, sanitize_text
from casemart.llm.lsh_forest import BANDS, MATCH_SCHEMA, SYMBOL_DTYPE, LSHForest
from casemart.operators.components import connected_components
from casemart.operators.counts import union_all
from casemart.operators.skew import join_lookup, salted_join
from casemart.storage.scratch import materialize, materialize_result

# Upper bounds on the average number of texts and bytes per block.
BLOCK_TEXTS = 256
BLOCK_BYTES = 4 << 20

_BLOCKS_PER_TASK = 64

# Safe sentinel: a core's ID is its minimum text ID, and text IDs are non-negative.
_NO_CORE = -1


def near_duplicate_classes(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return the ``doc_id``, ``class_id`` and link count (``n_links``) of every row.

    Two rows are linked if the similarity of their full texts meets the forest's threshold, which
    includes identical texts and duplicate rows. A class is a connected component of these links.
    Its ID is its minimum ``doc_id``, or null if no member has one. A text without words links only
    to its exact duplicates, and a null text has no links. Other columns are ignored, and empty
    input returns no rows.
    """
    classes = _compute_duplicate_classes(documents, forest)
    digests = documents.select("doc_id", _digest().alias("digest"))
    joined = join_lookup(digests, classes, ["digest"], "left")
    return joined.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep one unmodified row per class found by :func:`near_duplicate_classes`.

    The row with the minimum ``doc_id`` is kept. Ties are broken by a hash of the row's content.
    """
    classes = _compute_duplicate_classes(documents, forest)
    joined = join_lookup(
        pack_rows(documents, digest=_digest()), classes, ["digest"], "left"
    )
    candidates = joined.where("is_head and row.doc_id <=> class_id").groupBy("digest")
    representatives = candidates.agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unpack_rows(joined.where("is_head is null")).union(
        unpack_rows(representatives)
    )


def _digest(column: str = "text") -> Column:
    return unhex(substring(sha2(column, 256), 1, 32))


def _trie_node_key(depth: int) -> Column:
    """Hash a label's prefix to identify its node at ``depth``. Collisions only add candidates."""
    return xxhash64(substring("label", 1, SYMBOL_DTYPE.itemsize * (depth + 1))).alias(
        "node"
    )


def _compute_duplicate_classes(documents: DataFrame, forest: LSHForest) -> DataFrame:
    """Return ``class_id``, ``n_links`` and ``is_head`` by ``digest`` for texts that have links."""

    def build_classes() -> DataFrame:
        texts = _deduplicate_texts(documents, forest)
        matches = _find_matches(documents, texts, forest)
        edges = matches.where("text_id != root").selectExpr(
            "root as source", "text_id as target"
        )
        components = connected_components(edges).toDF("text_id", "component")
        link_counts = matches.groupBy("text_id").agg(F.sum("links").alias("links"))
        linked_texts = materialize(link_counts.join(components, "text_id"), "linked")

        members = join_lookup(texts, linked_texts, ["text_id"], "left").selectExpr(
            "digest",
            "first_id",
            "coalesce(component, text_id) as component",
            "copies - 1 + zeroifnull(links) as n_links",
        )
        members = members.where("n_links > 0")
        min_member = F.min(
            struct(isnull("first_id").alias("has_no_id"), "first_id", "digest")
        )
        representatives = materialize(
            members.groupBy("component").agg(min_member.alias("head")), "heads"
        )
        return join_lookup(members, representatives, ["component"]).selectExpr(
            "digest",
            "head.first_id as class_id",
            "n_links",
            "digest = head.digest as is_head",
        )

    return materialize_result(documents.sparkSession, build_classes, "classes")


def _deduplicate_texts(documents: DataFrame, forest: LSHForest) -> DataFrame:
    @arrow_udf("array<binary>")
    def forest_labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(forest.labels, batches)

    use_small_batches(documents.sparkSession)
    signatures = documents.where("text is not null").select(
        "doc_id",
        _digest().alias("digest"),
        octet_length("text").alias("size"),
        forest_labels(sanitize_text()).alias("labels"),
    )
    texts = signatures.groupBy("digest", "size", "labels").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    return materialize(
        texts.withColumn("text_id", monotonically_increasing_id()), "texts"
    )


def _find_matches(
    documents: DataFrame, texts: DataFrame, forest: LSHForest
) -> DataFrame:
    """Find matches within cores, then at decreasing trie depths until the target recall is met."""
    entries = _find_colliding_entries(texts, forest)
    contents = _contents(documents, texts, entries)
    cores = _find_cores(contents, forest)
    entries = join_lookup(entries, _assign_blocks(contents, cores), ["text_id"])

    core_matches = cores.selectExpr(
        "text_id", "core as root", "links", "cast(null as array<bigint>) as bands"
    )
    pass_results = []
    band_counts = np.zeros(BANDS, np.int64)
    depth = forest.depth
    previous_depth = forest.depth + 1
    while depth < previous_depth:
        tiles = _get_tile_members(entries, depth).join(contents, "text_id")
        pass_results.append(
            materialize(_verified(tiles, forest, depth, previous_depth), "findings")
        )
        totals = pass_results[-1].agg(
            *(zeroifnull(F.sum(get("bands", i))) for i in range(BANDS))
        )
        band_counts += totals.first()
        depth, previous_depth = forest.depth_for(band_counts, depth), depth
    return union_all([core_matches, *pass_results])


def _find_colliding_entries(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Return labels that share a minimum-depth node, with its lowest text ID as ``anchor``."""

    def filter_collisions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depths = forest.matched_depths(batch["label"])
            yield batch.append_column("matched", pa.array(depths)).filter(
                depths >= min_depth
            )

    min_depth = forest.least_depth
    labels = texts.select("text_id", explode("labels").alias("label"))
    tries = labels.repartitionByRange("label", "text_id").sortWithinPartitions("label")
    entries = tries.mapInArrow(
        filter_collisions, "text_id bigint, label binary, matched int"
    )
    entries = materialize(entries, "entries").withColumn(
        "node", _trie_node_key(min_depth)
    )
    nodes = entries.groupBy("node").agg(
        F.min("text_id").alias("anchor"), count("*").alias("crowd")
    )
    shared_nodes = materialize(nodes.where("crowd > 1").drop("crowd"), "nodes")
    return join_lookup(entries, shared_nodes, ["node"]).drop("node")


def _contents(documents: DataFrame, texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each candidate text's verification inputs and the minimum ``anchor`` of its nodes."""
    anchors = entries.groupBy("text_id").agg(F.min("anchor").alias("anchor"))
    candidates = anchors.join(texts.select("text_id", "digest", "first_id"), "text_id")
    candidates = materialize(candidates, "anchored")

    hashed = documents.select(
        "doc_id", sanitize_text().alias("text"), _digest().alias("digest")
    )
    first_docs = join_lookup(hashed, candidates, ["digest"]).where(
        "doc_id <=> first_id"
    )
    first_docs = first_docs.select("text_id", "anchor", "text")
    labels = texts.select("text_id", "size", "copies", "labels")
    labels = join_lookup(labels, candidates.select("text_id"), ["text_id"])
    return materialize(
        first_docs.dropDuplicates(["text_id"]).join(labels, "text_id"), "contents"
    )


def _with_group_split(texts: DataFrame, group_col: str) -> DataFrame:
    """Add ``cut``, a text's hash bucket in its group, or null if the group fits in one block."""
    blocks_needed = greatest(count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_BYTES)
    oversized = (
        texts.groupBy(group_col)
        .agg(ceil(blocks_needed).alias("cuts"))
        .where("cuts > 1")
    )
    joined = join_lookup(texts, materialize(oversized, "crowds"), [group_col], "left")
    return joined.withColumn("cut", pmod(xxhash64("text_id"), "cuts"))


def _find_cores(contents: DataFrame, forest: LSHForest) -> DataFrame:
    """For each ``text_id`` in a ``core``, count its ``links`` to the other members' documents.

    When the texts sharing an anchor exceed one block, a consensus is computed from their first hash
    bucket. The choice of consensus does not affect the final links, but a good one leaves fewer
    pairs to verify in tiles.
    """

    def compute_consensus(bucket: pa.Table) -> pa.Table:
        consensus = forest.consensus(bucket["text"].combine_chunks())
        return pa.table({"anchor": bucket["anchor"][:1], "consensus": [consensus]})

    @arrow_udf("boolean")
    def is_close(texts: pa.Array, consensuses: pa.Array) -> pa.Array:
        return forest.are_close(texts, consensuses)

    oversized = _with_group_split(contents, "anchor").where("cut is not null")
    first_buckets = (
        oversized.where("cut = 0").select("anchor", "text").groupBy("anchor")
    )
    consensuses = first_buckets.applyInArrow(
        compute_consensus, "anchor bigint, consensus binary"
    )
    consensuses = materialize(
        consensuses.withColumn("center", _digest("consensus")), "consensuses"
    )

    close_texts = salted_join(contents, consensuses, ["anchor"]).where(
        is_close("text", "consensus")
    )
    close_texts = materialize(
        close_texts.select("text_id", "copies", "center"), "close"
    )
    cores = close_texts.groupBy("center").agg(
        F.min("text_id").alias("core"), F.sum("copies").alias("documents")
    )
    members = join_lookup(close_texts, materialize(cores, "cores"), ["center"])
    return members.selectExpr("text_id", "core", "documents - copies as links")


def _assign_blocks(contents: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign texts to blocks. Any assignment that keeps cores separate produces the same links.

    To reduce the tile count, group texts by core (falling back to anchor) and split large groups.
    """
    texts = contents.select("text_id", "size", "anchor").join(cores, "text_id", "left")
    group_key = xxhash64(isnull("core"), coalesce("core", "anchor")).alias("group")
    core_id = coalesce("core", lit(_NO_CORE)).alias("core")
    bucketed = _with_group_split(
        texts.select("text_id", "size", core_id, group_key), "group"
    )
    block_id = xxhash64("group", "cut").alias("block")
    return materialize(bucketed.select("text_id", "core", block_id), "blocks")


def _get_tile_members(entries: DataFrame, depth: int) -> DataFrame:
    """Return the texts that have a candidate match in each tile (``one``, ``other``).

    A node has one *side* per core, plus one for all remaining texts. A block is joined to every
    side except its own core's, so block pairs within a core are never generated.
    """
    by_block = entries.where(col("matched") >= depth).groupBy(
        _trie_node_key(depth), "core", "block"
    )
    node_blocks = materialize(
        by_block.agg(collect_list("text_id").alias("members")), "parts"
    )
    num_salts = ceil(count("*") / _BLOCKS_PER_TASK).alias("salts")
    sides = node_blocks.groupBy("node", col("core").alias("side")).agg(num_salts)
    block_sides = salted_join(node_blocks, sides, ["node"])

    salted_blocks = block_sides.where("side = core").selectExpr(
        "node", "side", "pmod(block, salts) as salt", "block", "members"
    )
    partner_blocks = block_sides.where(f"side != core or side = {_NO_CORE}").selectExpr(
        "node", "side", "explode(sequence(0, salts - 1)) as salt", "block as partner"
    )
    block_pairs = salted_blocks.join(partner_blocks, ["node", "side", "salt"])
    by_pair = block_pairs.where("block != partner or size(members) > 1").groupBy(
        "block", "partner"
    )
    members = by_pair.agg(
        array_distinct(flatten(collect_set("members"))).alias("members")
    )
    return members.selectExpr(
        "least(block, partner) as one",
        "greatest(block, partner) as other",
        "block",
        "explode(members) as text_id",
    )


def _verified(
    tiles: DataFrame, forest: LSHForest, depth: int, previous_depth: int
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return forest.verify(tile, depth, previous_depth)

    return tiles.groupBy("one", "other").applyInArrow(
        verify_tile, from_arrow_schema(MATCH_SCHEMA)
    )
