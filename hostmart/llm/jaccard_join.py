"""Jaccard similarity self-join on word shingles, using MinHash LSH and Bayesian candidate pruning.

Exact duplicates are collapsed first. Texts that share a MinHash band are candidates. They are partitioned into blocks
of bounded size that co-locate likely matches, and each pair of blocks sharing a band forms a tile. A candidate pair
belongs to exactly one tile, where it is filtered by signature and then verified against the texts. Pairs are never
materialized as rows: for each text, a tile emits a candidate bitmap and finally a match count and one spanning edge.

This spreads a large cluster of near-duplicates across many bounded tasks. Counting its matches requires all of its
tiles. Deduplication only needs cluster membership, so it skips tiles that could only confirm a known cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    when,
    xxhash64,
)

from hostmart.llm.arrays import to_binary_array, flatten_binary_array
from hostmart.llm.minhash import (
    VALUE_TYPE,
    SimilarityConfig,
    generate_odd_multipliers,
    prune_candidate_pairs,
    compute_signatures,
    verify_candidate_pairs,
)
from hostmart.llm.tasks import map_texts, text_digest, utf8, with_text
from hostmart.operators.components import connected_components
from hostmart.operators.joins import broadcast_if_small
from hostmart.operators.numbering import with_global_row_number
from hostmart.sources.scratch import materialize

BLOCK_TEXTS = 768
_TEXT_BYTES = 2048  # Longer texts count proportionally more toward the block size
_TILE_KEY = ["low_block", "high_block"]


def cluster_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return doc_id, class_id, class_size and n_links (the number of other similar rows) for each input row.

    A cluster is a connected component of the similarity graph, and its class_id is its smallest doc_id. Full texts are
    compared, and the threshold is inclusive. A text shorter than a shingle is treated as one shingle. A text with no
    words matches only its exact duplicates, with null treated as empty. Repeated rows count as exact duplicates, and
    class_id is null only if every ID in the cluster is null. Other columns are ignored; empty input gives empty output.
    """
    signatures = _compute_document_signatures(documents, config)
    texts = _get_distinct_texts(signatures)
    members = _assign_lsh_buckets(texts, config).withColumns(
        {"component": col("node"), "is_open": lit(True)}
    )
    verified = _verify_candidates(
        documents, texts, _tiles(members, block_texts), config
    )
    cluster_stats = materialize(
        _build_clusters(texts, connected_components(_get_spanning_edges(verified)))
        .join(
            verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr(
            "digest",
            "class_id",
            "class_size",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    return signatures.join(broadcast_if_small(cluster_stats), "digest", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one full row per cluster of `cluster_near_duplicates`, choosing one with the smallest doc_id.

    Each text is first compared with its bucket leaders, which connects large near-duplicate clusters in linear time.
    Only texts still outside a leader's component are then compared with all members of that bucket.
    """
    texts = _get_distinct_texts(_compute_document_signatures(documents, config))
    members = _assign_lsh_buckets(texts, config)

    def find_edges(flagged_members: DataFrame) -> DataFrame:
        return _get_spanning_edges(
            _verify_candidates(
                documents, texts, _tiles(flagged_members, block_texts), config
            )
        )

    initial_components = connected_components(
        find_edges(
            members.selectExpr("*", "node AS component", "node = leader AS is_open")
        )
    )
    edges = find_edges(_flag_unresolved_buckets(members, initial_components)).union(
        initial_components.select("node", "component")
    )
    return _select_cluster_representatives(
        documents, _build_clusters(texts, connected_components(edges))
    )


def _select_cluster_representatives(
    documents: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Select one representative row per cluster.

    Only representatives with exact duplicates need a second lookup, so deduplicated texts go through a single join.
    """
    duplicate_digests = materialize(
        clusters.filter("copies > 1 OR NOT heads_class").select("digest", "heads_class")
    )
    duplicated_representatives = materialize(
        duplicate_digests.filter("heads_class").select("digest")
    )
    keyed_documents = documents.select(
        text_digest("text").alias("digest"), struct("*").alias("document")
    )
    id_nulls_last = struct(isnull("document.doc_id"), "document.doc_id")
    representatives = (
        keyed_documents.join(
            broadcast_if_small(duplicated_representatives), "digest", "left_semi"
        )
        .groupBy("digest")
        .agg(min_by("document", id_nulls_last).alias("document"))
    )
    return (
        keyed_documents.join(
            broadcast_if_small(duplicate_digests), "digest", "left_anti"
        )
        .unionByName(representatives)
        .select("document.*")
    )


def _compute_document_signatures(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    signature = map_texts(
        documents.sparkSession,
        lambda texts: compute_signatures(config, texts),
        "binary",
        "text",
    )
    digest = text_digest("text")
    effective_bytes = greatest(octet_length(utf8("text")), lit(_TEXT_BYTES))
    signatures = documents.select(
        "doc_id",
        digest.alias("digest"),
        effective_bytes.alias("room"),
        signature.alias("signature"),
    )
    return materialize(signatures)


def _get_distinct_texts(signatures: DataFrame) -> DataFrame:
    return materialize(
        signatures.groupBy("digest", "room", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _assign_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return node, room, bucket and leader (the bucket's smallest node) for each member of a shared LSH bucket."""
    band_bytes = config.band_values * VALUE_TYPE.itemsize
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(config.bands)
    ]
    bands = texts.filter("length(signature) > 0").select(
        "node", "room", explode(array(*band_hashes)).alias("bucket")
    )
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    return materialize(
        bands.join(
            broadcast_if_small(materialize(shared_buckets.drop("size"))), "bucket"
        )
    )


def _flag_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    component_lookup = broadcast_if_small(components)
    return materialize(
        members.join(component_lookup, "node", "left")
        .join(
            component_lookup.selectExpr("node AS leader", "component AS leading"),
            "leader",
            "left",
        )
        .withColumn("component", coalesce("component", "node"))
        .withColumn("is_open", col("component") != coalesce("leading", "leader"))
    )


def _tiles(members: DataFrame, block_texts: int) -> DataFrame:
    """Assign nodes to tiles so that each `is_open` member is compared with its entire bucket.

    Returns node, block, low_block and high_block.
    """
    node_leaders = members.groupBy("node", "room", "component").agg(
        F.min("leader").alias("leader")
    )
    blocks = with_global_row_number(
        node_leaders, ["leader", "component", "node"], "position", copies="room"
    ).selectExpr("node", f"(position - 1) div {block_texts * _TEXT_BYTES} AS block")
    member_blocks = members.join(broadcast_if_small(materialize(blocks)), "node")
    target_block_exprs = (
        struct(
            lit(is_open).alias("is_open"),
            array_sort(collect_set(block)).alias("blocks"),
        )
        for is_open, block in (
            (True, col("block")),
            (False, when(col("is_open"), col("block"))),
        )
    )
    target_blocks = materialize(
        member_blocks.groupBy("bucket").agg(inline(array(*target_block_exprs)))
    )
    return materialize(
        member_blocks.join(broadcast_if_small(target_blocks), ["bucket", "is_open"])
        .groupBy("node", "block")
        .agg(explode(array_distinct(flatten(collect_set("blocks")))).alias("other"))
        .selectExpr(
            "node",
            "block",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )


def _verify_candidates(
    documents: DataFrame, texts: DataFrame, tiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    candidates = materialize(
        texts.join(broadcast_if_small(tiles), "node")
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _prune_tile(config, tile),
            "low_block long, high_block long, node long, digest binary, copies long, partners binary",
        )
    )
    return materialize(
        with_text(candidates, documents)
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_tile(config, tile), "node long, root long, links long"
        )
    )


def _get_spanning_edges(verified: DataFrame) -> DataFrame:
    return verified.selectExpr("node AS a", "root AS b")


def _build_clusters(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Return node, digest, copies, class_id, class_size and heads_class for texts with an exact or near duplicate."""
    members = materialize(
        texts.join(broadcast_if_small(components), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "node",
            "digest",
            "doc_id",
            "copies",
            "coalesce(component, node) AS component",
        )
    )
    clusters = members.groupBy("component").agg(
        F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")).alias(
            "head"
        ),
        F.sum("copies").alias("class_size"),
    )
    return members.join(
        broadcast_if_small(materialize(clusters)), "component"
    ).selectExpr(
        "node",
        "digest",
        "copies",
        "head.doc_id AS class_id",
        "class_size",
        "digest = head.digest AS heads_class",
    )


def _prune_tile(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return the tile's texts that still have a candidate pair after pruning, each with a bitmap of its candidates.

    Bitmap positions refer to the returned rows.
    """
    tile = tile.sort_by("node")
    signatures = _to_byte_matrix(tile["signature"]).view(VALUE_TYPE)
    band_keys = signatures.reshape(
        len(tile), config.bands, -1
    ) @ generate_odd_multipliers(config.band_values)
    candidates = np.zeros((len(tile), len(tile)), bool)
    for keys in np.ascontiguousarray(band_keys.T >> 32, np.uint32):
        candidates |= keys[:, None] == keys
    if tile["low_block"][0] != tile["high_block"][0]:
        blocks = tile["block"].to_numpy()
        candidates &= blocks[:, None] != blocks
    candidates = np.triu(candidates, 1)
    left, right = candidates.nonzero()
    candidates[left, right] = prune_candidate_pairs(config, signatures, left, right)
    has_candidate = candidates.any(axis=0) | candidates.any(axis=1)
    bitmaps = np.packbits(candidates[has_candidate][:, has_candidate], axis=1)
    bitmap_column = to_binary_array(
        bitmaps.ravel(), np.arange(len(bitmaps) + 1) * bitmaps.shape[1]
    )
    return (
        tile.select([*_TILE_KEY, "node", "digest", "copies"])
        .filter(has_candidate)
        .append_column("partners", bitmap_column)
    )


def _verify_tile(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """For each matched text, return its matching row count and smallest connected node within the tile."""
    tile = tile.sort_by("node")
    candidates = np.unpackbits(
        _to_byte_matrix(tile["partners"]), axis=1, count=len(tile)
    ).view(bool)
    is_similar = verify_candidate_pairs(
        config, tile["text"].combine_chunks(), candidates
    )
    nodes = tile["node"].to_numpy()
    match_counts = (is_similar | is_similar.T) @ tile["copies"].to_numpy()
    roots = _find_component_roots(len(tile), *is_similar.nonzero())
    return pa.table(
        {"node": nodes, "root": nodes[roots], "links": match_counts}
    ).filter(match_counts > 0)


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(size)
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_byte_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return flatten_binary_array(column.combine_chunks())[0].reshape(len(column), -1)
