"""Cluster near-duplicate documents with an LSH forest.

1. Collapse documents with identical shingle sets into one representative.
2. Sort the paths of all trees and take neighbours with long common prefixes as candidate pairs.
3. Verify a few candidates per document on their full shingle sets. This already connects large
   clusters of near duplicates, so only candidates that still span components are verified next.
4. In dense regions, comparing neighbours can miss pairs. Prune documents that share too few
   shingles with other components, such as those that only share boilerplate. Of the rest, compare
   those outside the region's largest component exactly against the others, using bitsets in
   bounded-size tiles. A tile returns one edge per component that it merges into another.

This avoids both losing edges in dense regions and generating all pairs within a duplicate cluster.
"""

from functools import partial
from hashlib import blake2b
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from claimscope.llm.arrays import group_offsets, group_indices, slice_by_weight
from claimscope.llm.batches import (
    BATCH_BYTES,
    add_kernel_columns,
    document_id,
    map_groups,
    map_partitions,
    rebatch,
    text_bytes,
)
from claimscope.llm.blocks import (
    BLOCK_BYTES,
    KeyIndex,
    aggregate_over_keys,
    make_blocks,
    compute_shard_count,
    map_with_responses,
)
from claimscope.llm.components import connected_components, stars
from claimscope.llm.lsh_forest import LABEL_BYTES, Forest, common_prefix_lengths
from claimscope.sources.scratch import materialize, workspace

# Approximate number of shingles per tile side, including a fixed overhead per document.
TILE_SHINGLES = 1 << 18
_SHINGLES_PER_ROW = 128


def group_near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and that document is kept.
    Null texts and texts without words match nothing. Rows that share an id are treated as one
    document, which can match on any of its texts. Rows with a null id cannot be matched: they have
    no component and are kept. Other columns are ignored.
    """
    texts = docs.select(document_id(), text_bytes())
    with workspace(docs.sparkSession) as persist_result:
        schema = "n_shingles long, digest binary, signature binary"
        signatures = materialize(
            add_kernel_columns(
                texts, partial(_compute_signatures, forest), schema
            ).drop("text"),
            "signed",
        )
        unique_docs, exact_edges = _collapse_exact_duplicates(signatures.dropna())
        roots = connected_components(
            exact_edges.union(_find_similarity_edges(unique_docs, texts, forest))
        )
        grouped = _with_component(signatures.select("doc_id", "n_shingles"), roots)
        return persist_result(
            grouped.withColumn("kept", expr("doc_id <=> component_id")), "groups"
        )


def drop_near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Return one unchanged row per near-duplicate cluster, plus all rows with a null id."""
    groups = group_near_duplicates(docs, forest)
    rows = docs.select(struct("*").alias("row"), document_id())
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    distinct = (
        rows.where("doc_id IS NOT NULL").withColumn("nth", row_num).where("nth = 1")
    )
    deduped = distinct.join(
        groups.where("NOT kept").hint("shuffle_hash"), "doc_id", "left_anti"
    )
    return deduped.select("row.*").union(docs.where("doc_id IS NULL"))


def _compute_signatures(forest: Forest, texts: list[bytes]) -> tuple:
    shingle_sets = forest.shingle_sets(texts)
    digests = [blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets]
    return (
        [len(shingles) for shingles in shingle_sets],
        digests,
        forest.signatures(shingle_sets),
    )


def _collapse_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each shingle set, and edges to it from its duplicates."""
    unique_docs = signatures.groupBy("digest", "n_shingles", "signature").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    unique_docs = materialize(unique_docs, "originals")
    duplicated = unique_docs.where("copies > 1").select(
        "digest", col("doc_id").alias("partner")
    )
    edges = signatures.join(duplicated, "digest").select("doc_id", "partner")
    return unique_docs.select("doc_id", "signature"), edges


def _with_component(
    df: DataFrame,
    roots: DataFrame,
    node_col: str = "doc_id",
    name: str = "component_id",
) -> DataFrame:
    joined = df.join(roots.toDF(node_col, name), node_col, "left")
    return joined.withColumn(name, coalesce(name, node_col))


def _find_similarity_edges(
    unique_docs: DataFrame, texts: DataFrame, forest: Forest
) -> DataFrame:
    """Return enough verified edges to connect all near duplicates that the forest detects."""
    lsh_hits = materialize(_find_candidates(unique_docs, forest), "neighbours")
    hit_ids = lsh_hits.select(
        explode(array("doc_id", "partner")).alias("doc_id")
    ).distinct()
    texts = texts.join(hit_ids.hint("shuffle_hash"), "doc_id", "left_semi")
    texts = materialize(texts.distinct(), "texts")
    candidates = lsh_hits.where("region IS NULL").groupBy("doc_id", "partner")
    candidates = materialize(
        candidates.agg(F.sum("depth").alias("closeness")), "candidates"
    )

    # Picking partners by three independent criteria connects a dense cluster with high probability.
    partners = array(
        F.max(struct("closeness", "partner"))["partner"],
        min_by("partner", xxhash64("doc_id", "partner")),
        F.min("partner"),
    )
    seed_pairs = candidates.groupBy("doc_id").agg(
        array_distinct(partners).alias("picks")
    )
    seed_pairs = seed_pairs.select("doc_id", explode("picks").alias("partner"))
    roots = connected_components(_verify_pairs(seed_pairs, texts, forest))

    labelled_pairs = _with_component(
        _with_component(candidates, roots), roots, "partner", "other"
    )
    cross_component_pairs = labelled_pairs.where("component_id != other").select(
        "doc_id", "partner"
    )
    dense_docs = _with_component(
        lsh_hits.where("region IS NOT NULL").select("doc_id", "region"), roots
    )
    dense_edges = _find_dense_region_edges(dense_docs, texts, forest)
    return roots.union(_verify_pairs(cross_component_pairs, texts, forest)).union(
        dense_edges
    )


def _find_candidates(unique_docs: DataFrame, forest: Forest) -> DataFrame:
    """Return candidate pairs (smaller id in `partner`) and dense region members (`region` set)."""
    path_bytes = LABEL_BYTES * (1 + forest.depth)
    region_bytes = LABEL_BYTES * (1 + forest.min_depth)
    starts = range(1, forest.trees * path_bytes, path_bytes)
    paths = [substring("signature", start, path_bytes) for start in starts]
    leaves = unique_docs.select(explode(array(*paths)).alias("path"), "doc_id")
    sorted_leaves = leaves.repartitionByRange("path", "doc_id").sortWithinPartitions(
        "path", "doc_id"
    )

    def scan_paths(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            prefix_lens = common_prefix_lengths(
                forest.paths(batch["path"].to_pylist())[:, 0]
            )
            for rows, offset, depths in forest.neighbours(prefix_lens):
                pairs = np.sort([ids[rows], ids[rows + offset]], axis=0)
                yield pairs[1], pairs[0], depths, pa.nulls(len(rows))
            rows = forest.crowded(prefix_lens)
            regions = pc.binary_slice(batch["path"].take(rows), 0, region_bytes)
            yield ids[rows], pa.nulls(len(rows)), pa.nulls(len(rows)), regions

    return map_partitions(
        sorted_leaves,
        scan_paths,
        "doc_id long, partner long, depth long, region binary",
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, forest: Forest) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold."""

    def filter_similar_pairs(batches):
        for ids, partners, doc_texts, partner_texts in rebatch(batches):
            shingle_sets = forest.shingle_sets(doc_texts), forest.shingle_sets(
                partner_texts
            )
            is_similar = list(map(forest.are_similar, *shingle_sets))
            yield list(compress(ids, is_similar)), list(compress(partners, is_similar))

    pair_texts = pairs.join(texts, "doc_id").join(
        texts.toDF("partner", "partner_text"), "partner"
    )
    pair_texts = pair_texts.select("doc_id", "partner", "text", "partner_text")
    return map_partitions(pair_texts, filter_similar_pairs, "doc_id long, partner long")


def _find_dense_region_edges(
    dense_docs: DataFrame, texts: DataFrame, forest: Forest
) -> DataFrame:
    """Return edges that merge all components linked by a similar pair within a dense region."""
    regions = dense_docs.groupBy("region").agg(
        expr("min(component_id) < max(component_id) AS mixed")
    )
    members = dense_docs.join(materialize(regions.where("mixed"), "mixed"), "region")
    members = members.select("doc_id", "component_id")
    candidates = materialize(
        _filter_by_shingle_overlap(texts.join(members.distinct(), "doc_id"), forest)
    )
    weight = (length("shingles") / 8 + _SHINGLES_PER_ROW).alias("weight")
    component_weights = (
        dense_docs.join(candidates.select("doc_id", weight), "doc_id")
        .groupBy("region", "component_id")
        .agg(F.sum("weight").alias("weight"))
    )
    layouts = component_weights.groupBy("region").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / TILE_SHINGLES).alias("rows"),
        ceil(F.sum("weight") / TILE_SHINGLES).alias("columns"),
    )

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    region_docs = dense_docs.join(
        materialize(layouts.where("rows > 0"), "layouts"), "region"
    )
    cols = ["region", "doc_id", "component_id"]
    queries = region_docs.where("component_id != largest")
    assignments = queries.select(
        *cols, hash_bucket("rows"), explode_buckets("columns"), lit(True)
    ).union(
        region_docs.select(
            *cols, explode_buckets("rows"), hash_bucket("columns"), lit(False)
        )
    )
    tiles = assignments.toDF(*cols, "row", "column", "asks").join(candidates, "doc_id")
    # Sort by region, since its shingle sets compress much better when stored together.
    tiles = tiles.sortWithinPartitions("region")
    compare = partial(_compare_in_tile, forest)
    return map_groups(
        tiles, ["region", "row", "column"], compare, "doc_id long, partner long"
    )


def _filter_by_shingle_overlap(members: DataFrame, forest: Forest) -> DataFrame:
    """Return the members that share enough shingles with other components to reach the threshold.

    `shingles` holds only the shared shingles, while `size` is the size of the full set.
    """

    def build_shingle_block(doc_ids, components, texts):
        chunks = slice_by_weight([len(text) for text in texts], BATCH_BYTES)
        shingle_sets = [
            shingles
            for chunk in chunks
            for shingles in forest.shingle_sets(texts[chunk])
        ]
        metadata = np.array(
            [[len(shingles) for shingles in shingle_sets], doc_ids, components],
            np.int64,
        )
        return [np.concatenate(shingle_sets), *metadata], int(metadata[0].sum())

    def get_shingle_components(_, block):
        shingles, sizes, _, components = block
        return [shingles], [np.repeat(components, sizes)] * 2

    def filter_block(_, block, response):
        shingles, sizes, doc_ids, _ = block
        if len(shingles) == 0:
            return None
        min_comp, max_comp = KeyIndex([shingles], n_shards).spread(response)
        overlap = np.bincount(
            group_indices(sizes)[min_comp != max_comp], minlength=len(sizes)
        )
        shared_sets = np.split(
            shingles[min_comp != max_comp], group_offsets(overlap)[1:-1]
        )
        rows = np.flatnonzero(forest.is_link(overlap, overlap, sizes))
        return doc_ids[rows], sizes[rows], [shared_sets[row].tobytes() for row in rows]

    rows = members.select("doc_id", "component_id", "text")
    blocks = materialize(
        make_blocks(rows, build_shingle_block, BLOCK_BYTES), "shingles"
    )
    n_shards = compute_shard_count(blocks)
    responses = aggregate_over_keys(
        blocks, get_shingle_components, [np.minimum, np.maximum], n_shards
    )
    return map_with_responses(
        blocks, [responses], filter_block, "doc_id long, size long, shingles binary"
    )


def _compare_in_tile(forest: Forest, tile: pa.Table) -> tuple:
    components, sizes, is_query = (
        tile[name].to_numpy() for name in ("component_id", "size", "asks")
    )
    shingle_sets = tile["shingles"].to_pylist()
    codes, uniques = pd.factorize(np.frombuffer(b"".join(shingle_sets), np.uint64))
    doc_idx = group_indices(np.array([len(shingles) // 8 for shingles in shingle_sets]))
    bits = np.zeros((len(uniques) // 64 + 1, len(shingle_sets)), np.uint64)
    np.add.at(
        bits.reshape(-1),
        (codes >> 6) * len(shingle_sets) + doc_idx,
        1 << (codes & 63).view(np.uint64),
    )

    targets = np.flatnonzero(~is_query)
    target_bits = bits.take(targets, axis=1)
    edges = [np.zeros((2, 0), np.int64)]
    for row in np.flatnonzero(is_query):
        nonzero = np.flatnonzero(bits[:, row])
        overlap = np.bitwise_count(target_bits[nonzero] & bits[nonzero, row, None]).sum(
            0, dtype=np.int64
        )
        partners = components[
            targets[forest.is_link(overlap, sizes[row], sizes[targets])]
        ]
        edges.append([np.full(len(partners), components[row]), partners])
    return tuple(stars(np.hstack(edges)))
