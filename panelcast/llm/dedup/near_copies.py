"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Generate candidates from the index: any two signatures within the radius share an index key.
3. Verify candidates in tiles, first by Hamming distance and then on their full shingle sets. The
   first pass links candidates to pivots, and the second resolves the remaining pairs.
4. Before the second pass, prune pairs that cannot match with an exact prefix filter (Bayardo et
   al., 2007), since a common passage gives unrelated documents the same keys.
5. Compute the connected components of the resulting edges.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from panelcast.llm.dedup.camps import PivotedCandidates, select_pivots, with_key_counts
from panelcast.llm.dedup.components import find_connected_components
from panelcast.llm.dedup.minhash import SimilarityConfig
from panelcast.llm.dedup.tallies import block_tallies, with_key_totals
from panelcast.llm.dedup.tiles import spanning_links
from panelcast.llm.support.arrays import flat_bytes
from panelcast.llm.support.documents import (
    deduplicate_by_key,
    doc_id_as_long,
    clean_text,
)
from panelcast.llm.support.workers import MEGABYTE, map_blocks
from panelcast.operators.joins import join_lookup, join_shuffled, join_skewed
from panelcast.runtime.scratch import Stage, stage, workspace

_SKETCH_SCHEMA = "doc_id long, n_shingles long, signature binary, shingles binary"
_INDEX_ENTRY_SCHEMA = "key long, doc_id long, tally long"


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the smallest connected id) and `kept` per document.

    Text is tokenised on ASCII whitespace, and A-Z are lowercased. The similarity threshold is
    inclusive. Null texts and texts without words never match. Rows with a null id are dropped, and
    the rest are deduplicated by id. Other columns are ignored. Empty input gives empty output.
    """
    texts = deduplicate_by_key(documents.select(doc_id_as_long(), "text")).select(
        "doc_id", clean_text()
    )
    with workspace(documents.sparkSession, "near-copies") as keep:
        sketches = _compute_sketches(
            texts, similarity, _hash_shingles
        ).withColumnRenamed("shingles", "digest")
        sketches = keep(sketches, "sketches")
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest", "signature")
        representatives = keep(
            by_digest.agg(F.min("doc_id").alias("doc_id")), "distinct"
        )

        collisions = keep(_find_colliding_entries(representatives, similarity), "keys")
        parents = find_connected_components(
            _find_duplicate_edges(texts, collisions, similarity, keep), keep
        )
        components = join_lookup(
            representatives.selectExpr("digest", "doc_id as node"), parents, ["node"]
        )
        groups = join_skewed(sketches.drop("signature"), components, ["digest"]).select(
            "doc_id",
            "n_shingles",
            coalesce("parent", "node", "doc_id").alias("component_id"),
        )
        return stage(groups, "groups").withColumn("kept", expr("doc_id = component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    duplicates = (
        find_near_duplicate_groups(documents, similarity)
        .filter("not kept")
        .select("doc_id")
    )
    return join_lookup(
        deduplicate_by_key(documents), duplicates, ["doc_id"], "left_anti"
    )


def _hash_shingles(shingles: np.ndarray) -> bytes:
    return blake2b(shingles, digest_size=16).digest()


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, encode=np.ndarray.tobytes
) -> DataFrame:
    def sketch_block(block: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = similarity.shingle_sets(block["text"])
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": list(map(len, shingle_sets)),
                "signature": list(map(similarity.signature, shingle_sets)),
                "shingles": list(map(encode, shingle_sets)),
            }
        )

    return map_blocks(texts, sketch_block, _SKETCH_SCHEMA)


def _find_colliding_entries(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the Hamming index entries whose key occurs more than once."""

    def index_block(block: pa.RecordBatch) -> pa.RecordBatch:
        keys = similarity.keys(similarity.symbol_matrix(block["signature"]))
        return _build_entry_batch(block, keys.ravel(), keys.shape[1])

    signatures = sketches.select("doc_id", "signature")
    return _filter_repeated_keys(
        map_blocks(
            signatures, index_block, _INDEX_ENTRY_SCHEMA, 2 * MEGABYTE, "signature"
        )
    )


def _find_duplicate_edges(
    texts: DataFrame, collisions: DataFrame, similarity: SimilarityConfig, keep: Stage
) -> DataFrame:
    candidates = keep(select_pivots(collisions), "candidates")
    candidate_texts = join_lookup(texts, candidates, ["doc_id"], "left_semi")
    sketches = keep(_compute_sketches(candidate_texts, similarity), "sets")

    def verify_tiles(members: DataFrame) -> DataFrame:
        member_sketches = join_lookup(
            sketches, keep(members, "members"), ["doc_id"], "inner"
        )
        return keep(spanning_links(member_sketches, similarity), "links")

    with_sizes = join_lookup(
        sketches.select("doc_id", "n_shingles"), candidates, ["doc_id"], "inner"
    )
    pivoted_candidates = PivotedCandidates(keep(with_sizes, "followers"))
    pivot_edges = verify_tiles(pivoted_candidates.tiles())
    clusters = pivoted_candidates.camps(pivot_edges, keep)
    unresolved = join_lookup(
        sketches,
        keep(clusters.unsettled(collisions), "unsettled"),
        ["doc_id"],
        "left_semi",
    )
    return pivot_edges.union(
        verify_tiles(clusters.tiles(_build_prefix_index(unresolved, similarity, keep)))
    )


def _build_prefix_index(
    sketches: DataFrame, similarity: SimilarityConfig, keep: Stage
) -> DataFrame:
    """Index enough of each set's rarest shingles that any two near duplicates must share one.

    If a match requires an overlap of k shingles, omitting the k - 1 most frequent causes no false
    negatives. A set with too few shared shingles produces no entries.
    """

    def index_block(block: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_bytes(block["shingles"])
        return _build_entry_batch(block, data.view(np.int64), np.diff(offsets) // 8)

    shingles = sketches.select("doc_id", "shingles")
    entries = map_blocks(
        shingles, index_block, _INDEX_ENTRY_SCHEMA, 8 * MEGABYTE, "shingles"
    )
    keys_by_frequency = sort_array(collect_list(struct("count", "key")))["key"].alias(
        "keys"
    )
    shared_keys = (
        with_key_counts(keep(_filter_repeated_keys(entries), "shingles"))
        .groupBy("doc_id")
        .agg(keys_by_frequency)
    )
    with_sizes = join_shuffled(
        shared_keys, sketches.select("doc_id", "n_shingles"), ["doc_id"], "inner"
    )
    min_overlap = ceil(col("n_shingles") * similarity.min_percent / 100)
    prefix = F.slice(
        "keys", 1, greatest(size("keys") - min_overlap + 1, lit(0)).cast("int")
    )
    return keep(with_sizes.select(explode(prefix).alias("key"), "doc_id"), "rarest")


def _build_entry_batch(
    block: pa.RecordBatch, keys: np.ndarray, keys_per_doc: np.ndarray | int
) -> pa.RecordBatch:
    """Build a block's index entries from its flattened keys and per-document key counts."""
    return pa.record_batch(
        {
            "key": keys,
            "doc_id": np.repeat(block["doc_id"].to_numpy(), keys_per_doc),
            "tally": block_tallies(keys, np.ones_like(keys)),
        }
    )


def _filter_repeated_keys(entries: DataFrame) -> DataFrame:
    return with_key_totals(entries).filter("total != 1").select("key", "doc_id")
