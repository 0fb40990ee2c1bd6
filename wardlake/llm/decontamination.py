"""Detect benchmark contamination in training documents using an FM-index per corpus shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The index
stores dictionary-encoded words rather than hashes, so every match is exact. The corpus is never
shuffled: benchmark n-grams are broadcast to the shards, one size-bounded block at a time.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.chunks import (
    Texts,
    sizes_to_bounds,
    to_list_array,
    map_texts,
    ranges,
    to_struct_array,
)
from wardlake.llm.columns import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    text_bytes,
    temp_column_name,
    remove_spans,
)
from wardlake.llm.fm_index import PADDING, FmIndex
from wardlake.storage.scratch import materialize

SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_SEPARATOR, _FIRST_WORD = 1, 2
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)
_MATCHES_TYPE = f"struct<n_words: bigint, items: array<string>, words: {SPANS_TYPE}, bytes: {SPANS_TYPE}>"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag and remove every `window`-word n-gram that also occurs in a benchmark (item_id, text).

    Items shorter than `window` must match in full, and items without words never match. Adds
    `n_words`, `n_hit` (matched word count), `contaminated`, `item_ids` (distinct, sorted strings;
    items with a null id match but are not listed), `spans` (merged UTF-8 byte ranges) and
    `clean_text`.
    """
    matches_col = temp_column_name()
    annotated = docs.withColumn(matches_col, F.array().cast(f"array<{_MATCHES_TYPE}>"))
    for block_index, block in enumerate(_blocks(benchmark, block_bytes)):
        previous = materialize(annotated) if block_index else annotated
        annotated = previous.withColumn(
            matches_col,
            F.array_append(matches_col, _find_matches(block, window, shard_bytes)),
        )

    matches = F.col(matches_col)
    item_ids = F.flatten(matches["items"])
    annotated = annotated.withColumns(
        {
            "n_words": matches[0]["n_words"],
            "n_hit": total_span_length(merge_spans(F.flatten(matches["words"]))),
            "contaminated": F.size(F.flatten(matches["words"])) > 0,
            "item_ids": F.sort_array(F.array_distinct(F.array_compact(item_ids))),
            "spans": merge_spans(F.flatten(matches["bytes"])),
        }
    )
    clean_text = remove_spans(text_bytes(), F.col("spans")).cast("string")
    return annotated.withColumn("clean_text", clean_text).drop(matches_col)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition the benchmark items into one or more blocks with target size `block_bytes`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    return (items.filter(block_id == i).distinct() for i in range(n_blocks))


def _find_matches(block: DataFrame, window: int, shard_bytes: int) -> Column:
    phrases = block.sparkSession.sparkContext.broadcast(
        vars(_Phrases.of(block.toArrow(), window))
    )

    def create_matcher() -> Callable[[Texts], pa.Array]:
        return _Phrases(**phrases.value).search

    return map_texts(create_matcher, _MATCHES_TYPE, shard_bytes)


@dataclass(frozen=True)
class _Words:
    """Tokenized texts: each word's `vocabulary` id and byte range, with per-text word `bounds`."""

    vocabulary: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Words":
        in_word = _IS_WORD_BYTE.take(texts.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_bytes = _LOWER_CASE.take(texts.data.compress(in_word))
        words = (
            Texts(word_bytes, sizes_to_bounds(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        bounds = np.searchsorted(starts, texts.bounds)
        return cls(words.dictionary, words.indices.to_numpy(), starts, ends, bounds)


@dataclass(frozen=True)
class _Phrases:
    """Distinct benchmark n-grams as rows of word ids, with an inverted index to their items."""

    vocabulary: pa.Array
    windows: np.ndarray
    holders: np.ndarray
    holder_bounds: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = _Words.of(Texts.of(items["text"].combine_chunks()))
        word_counts = np.diff(words.bounds)
        window_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        item_idx = np.repeat(np.arange(len(word_counts)), window_counts)
        positions = ranges(words.bounds[:-1], window_counts)[:, None] + np.arange(
            window
        )
        within_item = positions < words.bounds[item_idx + 1, None]
        windows = np.where(
            within_item, words.numbers.take(positions, mode="clip"), PADDING
        )
        unique_windows, inverse, counts = np.unique(windows, False, True, True, axis=0)
        postings = item_idx[np.argsort(inverse)]
        item_ids = items["item_id"].combine_chunks()
        return cls(
            words.vocabulary,
            unique_windows,
            postings,
            sizes_to_bounds(counts),
            item_ids,
        )

    def search(self, shard: Texts) -> pa.Array:
        """Index a shard and return the matches for each document."""
        words = _Words.of(shard)
        index = FmIndex(
            np.insert(words.numbers + _FIRST_WORD, words.bounds[1:], _SEPARATOR)
        )
        candidates, symbols = self._in_symbols_of(words.vocabulary)
        rows, positions = index.find(symbols)

        # Each preceding document shifts a position by one separator.
        doc_idx = (
            np.searchsorted(
                words.bounds + np.arange(len(words.bounds)), positions, "right"
            )
            - 1
        )
        starts = positions - doc_idx
        ends = starts + (symbols != PADDING).sum(axis=1)[rows]
        return to_struct_array(
            n_words=np.diff(words.bounds),
            items=self._items_per_document(doc_idx, candidates[rows], len(shard)),
            words=_merge_spans_per_document(starts, ends, words.bounds),
            bytes=_merge_spans_per_document(
                words.starts[starts], words.ends[ends - 1], shard.bounds
            ),
        )

    def _in_symbols_of(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and shard encodings of windows with no out-of-vocabulary words."""
        word_ids = pc.index_in(self.vocabulary, vocabulary).fill_null(
            _SEPARATOR - _FIRST_WORD
        )
        # PADDING is -1, so it indexes the appended last entry and maps to itself.
        symbols = np.append(word_ids.to_numpy() + _FIRST_WORD, np.int32(PADDING))[
            self.windows
        ]
        candidates = np.flatnonzero((symbols != _SEPARATOR).all(axis=1))
        return candidates, symbols[candidates]

    def _items_per_document(
        self, doc_idx: np.ndarray, window_idx: np.ndarray, n_docs: int
    ) -> pa.Array:
        doc_idx, window_idx = np.divmod(np.unique(doc_idx << 32 | window_idx), 1 << 32)
        counts = self.holder_bounds[window_idx + 1] - self.holder_bounds[window_idx]
        item_idx = self.holders[ranges(self.holder_bounds[window_idx], counts)]
        doc_idx, item_idx = np.divmod(
            np.unique(np.repeat(doc_idx, counts) << 32 | item_idx), 1 << 32
        )
        return to_list_array(
            np.searchsorted(doc_idx, np.arange(n_docs + 1)),
            self.item_ids.take(item_idx),
        )


def _merge_spans_per_document(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Merge overlapping spans in a shard and convert them to document-relative offsets."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts) + 1, bool)
    is_span_start[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_span_start[:-1]]
    ends = ends[is_span_start[1:]]
    span_bounds = np.searchsorted(starts, bounds)
    doc_offsets = np.repeat(bounds[:-1], np.diff(span_bounds))
    return to_list_array(
        span_bounds, to_struct_array(start=starts - doc_offsets, end=ends - doc_offsets)
    )
