"""Near-duplicate document grouping using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before comparison, and the edges between distinct fingerprints are
reduced to spanning stars within each task, so a large group never expands into all of its pairs.
Texts are read once and never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.chunks import Texts, map_texts
from wardlake.llm.pigeonhole import BITS, find_similar_fingerprints
from wardlake.operators.components import connected_components
from wardlake.operators.joins import join_lookup, anti_join
from wardlake.storage.scratch import materialize

HASH_SEED = 42
LINKS_PER_TASK = 1_000_000

_HASHES_PER_BATCH = 1 << 16
_EDGE_SCHEMA = "node bigint, root bigint"


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of a text's shingle hashes as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is
    treated as one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Return only the doc_id, `fingerprint` and `component_id` of each row.

    Fingerprints are connected if their Hamming distance is at most `distance`, and a component's id
    is its smallest doc_id. Texts without words are grouped like any others. The id is null if every
    doc_id in the component is null.
    """

    def make_hasher() -> Callable[[Texts], pa.Array]:
        return lambda texts: pa.array(
            [fingerprint(t, shingle_words) for t in texts], pa.int64()
        )

    fingerprints = materialize(
        docs.select("doc_id", map_texts(make_hasher, "bigint").alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, distance)


def group_fingerprints(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of (doc_id, fingerprint)."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    roots_df = connected_components(
        _spanning_edges(find_similar_fingerprints(distinct_df, distance))
    )
    nodes_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes_df = materialize(
        nodes_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components_df = nodes_df.groupBy("root").agg(F.min("first").alias("component_id"))
    lookup_df = join_lookup(nodes_df, components_df, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints, lookup_df, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest doc_id in each near-duplicate group.

    Rows that share a doc_id are kept or dropped together. Rows with a null doc_id are kept.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, distance)
    return anti_join(
        docs, groups_df.filter("doc_id > component_id").select("doc_id").distinct()
    )


def _spanning_edges(neighbours_df: DataFrame) -> DataFrame:
    """Reduce edges per partition, then again after coalescing, preserving connected components."""
    edges_df = materialize(neighbours_df.mapInArrow(_reduce_edges, _EDGE_SCHEMA))
    n_partitions = max(1, math.ceil(edges_df.count() / LINKS_PER_TASK))
    coalesced_df = edges_df.selectExpr(
        "node AS fingerprint", "array(root) AS neighbours"
    ).coalesce(n_partitions)
    return coalesced_df.mapInArrow(_reduce_edges, _EDGE_SCHEMA)


def _reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        neighbours = batch["neighbours"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        edge_buffer = np.hstack(
            [edge_buffer, [sources, neighbours.flatten().to_numpy()]]
        )
        if edge_buffer.shape[1] > LINKS_PER_TASK:
            yield _to_star_edges(edge_buffer)
            edge_buffer = edge_buffer[:, :0]
    yield _to_star_edges(edge_buffer)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
