"""Tokenise a corpus into bit-packed shard files and read them back.

An output directory contains shards (see `packed_shard`) and a Parquet `manifest` that records their
order. Each task attempt writes its own file, and only committed attempts are added to the manifest.
A lost executor can therefore leave an orphaned file behind, but that file is never read.
"""

import math
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlake.llm.chunks import Texts, row_slices
from wardlake.llm.columns import text_bytes
from wardlake.llm.packed_shard import ShardReader, ShardWriter, id_width
from wardlake.llm.segments import SegmentEncoder, batch_joinable_segments
from wardlake.sources.listing import resolve_filesystem
from wardlake.storage import filesystem

# Larger shards give each task a higher hit rate in its cache of encoded words.
SHARD_TEXT_BYTES = 72 << 20

_SHARD_COLUMNS = (
    "shard int, file string, first_doc_id bigint, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_COLUMNS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_IDS_PER_READ = 1 << 20
_SEGMENTS_PER_CALL = 200
_SEGMENT_CACHE_SIZE = 1_000_000


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = True,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Write each text's token ids, then `end_id`, to a new directory in ascending doc_id order.

    Each shard covers about `shard_text_bytes` of text, or less if cores would otherwise be idle.
    Null or empty text produces only `end_id`. Rows with the same doc_id are all written, ordered by
    text. Rows with a null doc_id are dropped, and other columns are ignored. See `SegmentEncoder`
    for `by_word`.
    """
    spark = docs.sparkSession
    output_dir = filesystem.qualify_path(spark, output_dir)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    bit_width = id_width(max(end_id, *tokenizer.get_vocab().values()) + 1)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer.to_str())

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = _get_encoder(tokenizer_broadcast.value, by_word)
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.bin"
        fs, path = _create_output_dir(output_dir)
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            writer = ShardWriter(stream, bit_width)
            for batch in chain([first_batch], batches):
                doc_ids = batch["doc_id"].to_numpy()
                for rows, texts in Texts.of(batch["text"]).chunks():
                    ids, bounds = encoder(texts)
                    terminated_ids = np.insert(ids, bounds[1:], end_id)
                    writer.add_block(
                        doc_ids[rows], terminated_ids, bounds + np.arange(len(bounds))
                    )
            writer.finish()
        yield pa.record_batch(
            {
                "shard": pa.array([shard_id], pa.int32()),
                "file": [file_name],
                "first_doc_id": first_batch["doc_id"][:1],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_bytes().alias("text")
    ).dropna()
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / shard_text_bytes)
    )
    sorted_df = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = sorted_df.mapInArrow(write_shard, _SHARD_COLUMNS)
    # An unpartitioned window is fine here: there is only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers, suitable for `numpy.frombuffer`.
    """
    input_dir = filesystem.qualify_path(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(input_dir)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                yield from _documents(ShardReader(file), shard["start"])

    manifest = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, _DOCUMENT_COLUMNS
    )


def read_document(spark: SparkSession, input_dir: str, doc_id: int) -> np.ndarray:
    """Read only the token ids of the first document with the given `doc_id`.

    Raises:
        KeyError: If the directory contains no such document.
    """
    input_dir = filesystem.qualify_path(spark, input_dir)
    shards = spark.read.parquet(f"{input_dir}/manifest").filter(
        F.col("first_doc_id") <= doc_id
    )
    if file_name := shards.agg(F.max_by("file", "shard")).first()[0]:
        fs, path = resolve_filesystem(input_dir)
        with fs.open_input_file(f"{path}/{file_name}") as file:
            reader = ShardReader(file)
            index = np.searchsorted(reader.doc_ids, doc_id)
            if doc_id in reader.doc_ids[index : index + 1]:
                return reader.read(*reader.bounds[index : index + 2])
    raise KeyError(doc_id)


def _create_output_dir(output_dir: str) -> tuple[FileSystem, str]:
    fs, path = resolve_filesystem(output_dir)
    fs.create_dir(path)
    return fs, path


def _get_encoder(tokenizer_json: str, by_word: bool) -> SegmentEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(segments: list[str]) -> Iterator[list[int]]:
        # Call overhead is as costly as encoding a word, so batch words and split the ids by offset.
        for batch in batch_joinable_segments(
            segments, _SEGMENTS_PER_CALL if by_word else 1
        ):
            encoding = tokenizer.encode("".join(batch), add_special_tokens=False)
            ids, end_offsets = encoding.ids, [end for _, end in encoding.offsets]
            splits = [
                bisect_right(end_offsets, end)
                for end in accumulate(map(len, batch[:-1]))
            ]
            yield from (
                ids[start:stop] for start, stop in pairwise([0, *splits, len(ids)])
            )

    return SegmentEncoder(encode, by_word, _SEGMENT_CACHE_SIZE)


def _documents(reader: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
    for rows in row_slices(reader.bounds, _IDS_PER_READ):
        bounds = reader.bounds[rows.start : rows.stop + 1]
        ids = reader.read(bounds[0], bounds[-1])
        id_bytes = Texts(ids.view(np.uint8), (bounds - bounds[0]) * ids.itemsize)
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[rows],
                "start": shard_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": id_bytes.to_arrow().cast(pa.binary()),
            }
        )
