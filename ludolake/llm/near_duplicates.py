"""Group near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. The Hamming join assigns the representatives to overlapping candidate groups.
3. Each group is split into bounded-size blocks, and a task verifies edges within a *tile* (a pair
   of blocks) using the full shingle sets. It returns a forest rather than all matching pairs.
4. Adjacent blocks are compared first, which connects a large cluster in linear time. Documents
   still outside their group's largest component are then compared with every block, so no edge is
   missed. A document skips this pass only if it has too many unique shingles to match any other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.numbers import ceil_div
from ludolake.llm.corpus import (
    drop_ids,
    keep_ids,
    deduplicate_by_key,
    deduplicate_texts_by_id,
)
from ludolake.llm.hamming_join import SignatureLayout, find_hamming_groups
from ludolake.llm.minhash import (
    find_component_roots,
    compute_minhash_signatures,
    max_signature_distance,
    build_shingle_sets,
)
from ludolake.llm.words import release_memory, iter_text_slices
from ludolake.operators.components import connected_components
from ludolake.operators.salting import salted_join
from ludolake.storage.scratch import Scratch, materialize

_SKETCHES = "doc_id long, n_shingles long, fingerprint binary, signature binary"
# Added to each document's shingle count, so the number of documents per block is also bounded.
_BASE_WEIGHT = 256
# In a ring of up to this many blocks, every pair of blocks is adjacent.
_COMPLETE_RING = 3
_LARGE_TILE_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if their shingle sets have at least ``min_percent`` Jaccard similarity.

    With the default layout, the signature join has a false negative rate of 1 in 25 million at
    exactly 85% similarity and 1 in 70,000 at 80%. ``block_shingles`` does not affect the results.
    """

    min_percent: int = 80
    shingle_words: int = 5
    layout: SignatureLayout = SignatureLayout()
    block_shingles: int = 2**19


def find_near_duplicate_components(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's smallest id.

    Texts are split on whitespace, with A-Z lowercased, and compared in full. A text shorter than a
    shingle produces a single shingle. Null or blank texts have no shingles and never match. Rows
    with a null id are dropped, duplicate ids keep the lexicographically greatest text, and other
    columns are ignored. Empty input gives empty output.
    """
    texts = deduplicate_texts_by_id(documents)
    with Scratch(documents.sparkSession) as scratch:
        sketches = scratch.keep(
            texts.mapInArrow(partial(_sketch_batches, rule), _SKETCHES)
        )
        distinct_sets = scratch.keep(
            sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
            )
        )
        components = _link_sets(
            distinct_sets.filter(F.col("n_shingles") > 0), texts, rule, scratch
        )
        component_lookup = distinct_sets.join(components, "doc_id", "left").select(
            "fingerprint", F.coalesce("component", "doc_id").alias("component")
        )
        members = salted_join(
            sketches,
            component_lookup,
            ["fingerprint"],
            spread_by="doc_id",
            counts=distinct_sets,
        )
        component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(
            F.col("doc_id")
        )
        return materialize(
            members.select("doc_id", "n_shingles", component.alias("component_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    documents = deduplicate_by_key(documents)
    components = find_near_duplicate_components(documents, rule)
    return drop_ids(documents, components.filter("doc_id != component_id"))


def _sketch_batches(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    layout = rule.layout
    for batch in iter_text_slices(batches):
        shingle_sets = build_shingle_sets(batch["text"], rule.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": layout.encode(
                    compute_minhash_signatures(shingle_sets, layout.length, layout.bits)
                ),
            }
        )


def _link_sets(
    distinct_sets: DataFrame, texts: DataFrame, rule: SimilarityRule, scratch: Scratch
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for each distinct shingle set that matches another."""
    weights = distinct_sets.select(
        "doc_id", (F.col("n_shingles") + _BASE_WEIGHT).alias("weight")
    )
    signatures = distinct_sets.select("doc_id", "signature")
    members = scratch.keep(
        find_hamming_groups(signatures, rule.layout, scratch).join(weights, "doc_id")
    )
    candidates = keep_ids(texts, members).join(signatures, "doc_id")
    n_blocks = ceil_div(F.sum("weight"), rule.block_shingles).alias("blocks")
    groups = scratch.keep(
        members.groupBy("group").agg(n_blocks, F.count("*").alias("count"))
    )

    def find_components(edges: DataFrame) -> DataFrame:
        return connected_components(edges, scratch).selectExpr(
            "node AS doc_id", "component"
        )

    edges = scratch.keep(_confirm(_build_ring_tiles(members, groups), candidates, rule))
    large_groups = groups.filter(F.col("blocks") > _COMPLETE_RING)
    if large_groups.isEmpty():
        return find_components(edges)
    ring_components = scratch.keep(find_components(edges))
    large_group_members = salted_join(
        members,
        large_groups.select("group"),
        ["group"],
        "inner",
        "doc_id",
        large_groups,
    )
    large_group_members = scratch.keep(
        large_group_members.join(ring_components, "doc_id", "left")
    )
    matchable = large_group_members.join(
        _find_isolated_documents(keep_ids(texts, large_group_members), rule),
        "doc_id",
        "left_anti",
    )
    tiles = _build_cross_component_tiles(matchable, rule.block_shingles, scratch)
    return find_components(ring_components.union(_confirm(tiles, candidates, rule)))


def _find_isolated_documents(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the ``doc_id`` of each text with too many unique shingles to match any other.

    Texts that share only a long passage can skew a single candidate group. This check prunes them
    in linear time.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingle_sets = build_shingle_sets(batch["text"], rule.shingle_words)
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            columns = [
                np.repeat(values, sizes)
                for values in (batch["doc_id"].to_numpy(), sizes)
            ]
            shingles = np.concatenate(shingle_sets).view(np.int64)
            yield pa.record_batch([*columns, shingles], ["doc_id", "size", "shingle"])

    shingles = texts.mapInArrow(
        explode_shingles, "doc_id long, size long, shingle long"
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        *(F.min(name).alias(name) for name in ("doc_id", "size"))
    )
    unique_counts = (
        doc_frequencies.filter(F.col("holders") == 1).groupBy("doc_id", "size").count()
    )
    size = F.col("size")
    return unique_counts.filter(
        100 * (size - F.col("count")) < rule.min_percent * size
    ).select("doc_id")


def _build_ring_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each block with the previous and next block in its group's ring."""
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    partner_blocks = F.array_distinct(
        F.array(*(F.pmod(block + step, "blocks") for step in (-1, 1)))
    )
    return _build_tiles(members, groups, block, partner_blocks)


def _build_cross_component_tiles(
    members: DataFrame, block_shingles: int, scratch: Scratch
) -> DataFrame:
    """Pair each block outside a group's largest ``component`` with every block in the group."""
    members = scratch.keep(
        members.withColumn("component", F.coalesce("component", "doc_id"))
    )
    component_sizes = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("count")
    )
    groups = component_sizes.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        ceil_div(F.max("weight"), block_shingles).alias("main_blocks"),
        ceil_div(F.sum("weight") - F.max("weight"), block_shingles).alias(
            "outer_blocks"
        ),
        F.sum("count").alias("count"),
    )
    n_outer = F.col("outer_blocks")
    n_main = F.col("main_blocks")
    id_hash = F.xxhash64("doc_id")
    is_outside = F.col("component") != F.col("main")
    block = F.when(is_outside, F.pmod(id_hash, n_outer)).otherwise(
        n_outer + F.pmod(id_hash, n_main)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outside, n_outer + n_main).otherwise(n_outer) - 1
    )
    return _build_tiles(members, groups.filter(n_outer > 0), block, partner_blocks)


def _build_tiles(
    members: DataFrame, groups: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    joined = salted_join(members, groups, ["group"], spread_by="doc_id", counts=groups)
    paired = joined.select(
        "*", block.alias("block"), F.explode(partner_blocks).alias("partner")
    )
    block_cols = ("block", "partner")
    return paired.select(
        "doc_id",
        "group",
        F.least(*block_cols).alias("low"),
        F.greatest(*block_cols).alias("high"),
    )


def _confirm(
    tiles: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return verified edges from each ``doc_id`` to the smallest id it connects to in a tile."""
    layout = rule.layout
    max_distance = max(
        layout.radius, max_signature_distance(layout.length, rule.min_percent / 100)
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), rule.shingle_words
        )
        signatures = layout.decode(tile["signature"])
        roots = ids[
            find_component_roots(
                shingle_sets, signatures, max_distance, rule.min_percent
            )
        ]
        if tile.nbytes > _LARGE_TILE_BYTES:
            release_memory()
        return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})

    by_tile = tiles.join(candidates, "doc_id").groupBy("group", "low", "high")
    return by_tile.applyInArrow(find_tile_edges, "doc_id long, root long")
