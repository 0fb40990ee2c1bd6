"""Cross-document substring deduplication using a distributed sparse suffix array.

Suffixes are range-partitioned by sampled splitters, each bucket is sorted with multikey quicksort,
and duplicates are found from the common prefixes of adjacent suffixes; see `suffix_buckets` for
details. Raw bytes are compared, so the result is exact and sampling affects only the partitioning.
"""

import contextlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.chunks import Texts
from wardlake.llm.columns import (
    SPANS_TYPE,
    total_span_length,
    let,
    merge_spans,
    text_bytes,
    temp_column_name,
    remove_spans,
)
from wardlake.llm.suffix_buckets import LEAD, Buckets, compute_anchors, window_keys
from wardlake.storage.scratch import materialize

BUCKET_BYTES = 4 << 20

# Caps the broadcast splitters at about 160 MB. Beyond 8 TB of text, buckets grow instead.
MAX_BUCKETS = 1 << 21

_BUCKETS_PER_TASK = 2
_SAMPLES_PER_BUCKET = 64
_SAMPLES_PER_TASK = 1 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller doc_id.

    Adds `n_bytes`, `n_removed`, `spans` (the maximal removed byte ranges) and `kept` (the remaining
    bytes). Removal may split a multi-byte character. Matching uses the original input. Duplicates
    within one doc_id are kept, and rows with a null doc_id are excluded from matching. Each bucket
    holds the suffixes of about `bucket_bytes` of text and needs roughly 40 times that in memory.
    """
    if length < LEAD:
        raise ValueError(f"length must be at least {LEAD}")
    spark = docs.sparkSession
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_bytes().alias("text")
    ).dropna()
    splitters = spark.sparkContext.broadcast(
        _sample_splitters(texts_df, length, bucket_bytes)
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return Buckets(length, splitters.value).deal(batches)

    def find_duplicates(blocks: pa.Table) -> pa.Table:
        return Buckets(length, splitters.value).search(blocks)

    duplicates_df = (
        texts_df.mapInArrow(
            partition_suffixes, "bucket int, numbers binary, content binary"
        )
        .repartitionById(
            math.ceil((len(splitters.value) + 1) / _BUCKETS_PER_TASK), "bucket"
        )
        .groupBy("bucket")
        .applyInArrow(find_duplicates, "doc_id bigint, start bigint, content binary")
        .selectExpr(
            "doc_id", "start", "start + length(content) AS end", "crc32(content) AS crc"
        )
    )
    with _shuffle_cleanup_enabled(spark):
        duplicates_df = materialize(duplicates_df)
    return _remove_duplicate_spans(docs, duplicates_df)


def _sample_splitters(
    texts_df: DataFrame, length: int, bucket_bytes: int
) -> np.ndarray:
    """Sample windows at a fixed stride and return evenly spaced keys from the sorted sample."""
    stride = max(1, bucket_bytes // _SAMPLES_PER_BUCKET)
    first = F.pmod(F.xxhash64("doc_id"), stride) + 1
    last = F.length("text") - length + 1
    starts = F.when(first <= last, F.sequence(first, last, F.lit(stride)))

    def sample_windows(text: Column) -> Column:
        return F.transform(starts, lambda start: F.substring(text, start, length))

    def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = Texts.of(batch["window"]).data
            offsets = compute_anchors(data, length)[::length] % length
            keys = window_keys(
                data.reshape(-1, length), offsets, batch["doc_id"].to_numpy()
            )
            key_bytes = Texts(
                keys.view(np.uint8), np.arange(len(keys) + 1) * keys.itemsize
            )
            yield pa.record_batch({"key": key_bytes.to_arrow().cast(pa.binary())})

    sample_df = texts_df.select(
        "doc_id", F.explode(let(F.col("text"), sample_windows)).alias("window")
    )
    sample_df = materialize(sample_df.mapInArrow(to_keys, "key binary"))
    n_samples = sample_df.count()
    step = max(_SAMPLES_PER_BUCKET, math.ceil(n_samples / MAX_BUCKETS))
    sorted_df = sample_df.orderBy("key").coalesce(
        max(1, n_samples // _SAMPLES_PER_TASK)
    )
    splitters_df = sorted_df.filter(F.monotonically_increasing_id() % step == step - 1)
    return np.sort(np.array(splitters_df.toArrow()["key"].to_pylist(), "S"))


@contextlib.contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, as the suffix shuffle exceeds the corpus size."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _remove_duplicate_spans(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    duplicates_col = temp_column_name()
    doc_spans_df = duplicates_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "crc")).alias(duplicates_col)
    )

    def merge_matching_spans(content: Column) -> Column:
        # Rows may share a doc_id, so use the checksum to identify which row a span came from.
        def matches_checksum(span: Column) -> Column:
            start, end = span["start"], span["end"]
            return F.crc32(F.substring(content, start + 1, end - start)) == span["crc"]

        return let(F.filter(duplicates_col, matches_checksum), merge_spans)

    spans = F.when(F.isnull(duplicates_col), F.array().cast(SPANS_TYPE))
    joined_df = docs.join(doc_spans_df, "doc_id", "left")
    joined_df = joined_df.withColumn(
        "spans", spans.otherwise(let(text_bytes(), merge_matching_spans))
    ).drop(duplicates_col)
    return joined_df.withColumns(
        {
            "n_bytes": F.length(text_bytes()).cast("bigint"),
            "n_removed": total_span_length(F.col("spans")),
            "kept": remove_spans(text_bytes(), F.col("spans")),
        }
    )
