"""Map and reduce sides of the suffix shuffle: partition texts into runs, then search each bucket.

A *window* is any `length`-byte substring of a document. Its *anchor* is the start of its minimizer,
the 16-byte substring with the smallest hash. The anchor depends only on the window's bytes, so
equal windows have the same anchor offset, and only the suffixes at anchors need to be sorted: about
one in 18 for 50-byte windows. Consecutive windows that share an anchor are shuffled as one *run*.

Windows are sorted by the 16-byte prefix of their anchor's suffix (the *lead*), then by anchor
offset, window bytes and doc_id. Splitters are full sort keys, which handles skew: even a single
phrase that makes up a third of the corpus is spread across many buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from wardlake.llm.chunks import (
    CHUNK_BYTES,
    Texts,
    sizes_to_bounds,
    ranges,
    row_slices,
    run_starts,
)
from wardlake.llm.suffix_sorting import SortedStrings

LEAD = 16

_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_POSITION_BITS = np.uint64((1 << 20) - 1)
_WINDOWS_PER_STEP = 1 << 16
_SIGN_BIT = np.int64(-(1 << 63))
_LEVEL = 1

# Small blocks compress poorly, so the chunk size scales with the number of buckets.
_TEXT_BYTES_PER_BLOCK = 2 << 10
_LARGEST_CHUNK_BYTES = 8 << 20

# Metadata fields per run: doc_id, start of the first window, window count and anchor offset.
_FIELDS = 4


def compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor position of each sliding window over `data`."""
    anchors = np.empty(max(0, len(data) - length + 1), np.int32)
    for start in range(0, len(anchors), _WINDOWS_PER_STEP):
        chunk = data[start : start + _WINDOWS_PER_STEP + length - 1]
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)).copy()
        hashes = words[:-8] * _MULTIPLIERS[0] + words[8:] * _MULTIPLIERS[1]
        minima = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, length - LEAD + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors[start : start + len(minima)] = start + (minima & _POSITION_BITS)
    return anchors


def window_keys(
    windows: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Build binary sort keys from windows (one per row), their anchor offsets and their doc_ids."""
    keys = np.empty(len(windows), _key_layout(windows.shape[1]))
    keys["lead"] = sliding_window_view(windows, LEAD, axis=1)[
        np.arange(len(windows)), offsets
    ]
    keys["offset"], keys["window"], keys["doc_id"] = (
        offsets,
        windows,
        doc_ids ^ _SIGN_BIT,
    )
    return keys.view(f"S{keys.itemsize}")


def _key_layout(length: int) -> np.dtype:
    fields = [
        ("lead", "u1", LEAD),
        ("offset", ">u2"),
        ("window", "u1", length),
        ("doc_id", ">i8"),
    ]
    return np.dtype(fields)


@dataclass(frozen=True)
class Buckets:
    """Range partitions of window keys: bucket b ends with splitter b, and the last is unbounded."""

    length: int
    splitters: np.ndarray

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition (doc_id, text) into compressed blocks of runs: (bucket, numbers, content)."""
        splitter_leads = self.splitters.astype(f"S{LEAD}")
        chunk_size = min(
            max(len(splitter_leads) * _TEXT_BYTES_PER_BLOCK, CHUNK_BYTES),
            _LARGEST_CHUNK_BYTES,
        )
        for batch in batches:
            texts = Texts.of(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            for start in range(0, len(texts.data) - self.length + 1, chunk_size):
                data = texts.data[start : start + chunk_size + self.length - 1]
                yield self._blocks(
                    Texts(data, texts.bounds - start), doc_ids, splitter_leads
                )

    def search(self, blocks: pa.Table) -> pa.Table:
        """Return (doc_id, start, content) for a bucket's windows also found in a smaller doc_id."""
        metadata, aligned = self._unpack(blocks)
        max_offset = self.length - LEAD

        # A duplicate window must match forward from its anchor and backward from the lead's end.
        forward = SortedStrings(aligned[:, max_offset:])
        is_candidate = forward.longest_match() >= self.length - metadata[3]
        metadata = metadata[:, is_candidate]
        aligned = aligned[is_candidate]
        forward = forward.only(is_candidate)
        backward = SortedStrings(aligned[:, self.length - 1 :: -1].copy())
        is_candidate = (
            forward.longest_match() + backward.longest_match() >= self.length + LEAD
        )
        doc_ids, starts, counts, offsets = metadata[:, is_candidate]
        aligned = aligned[is_candidate]
        forward = forward.only(is_candidate)
        backward = backward.only(is_candidate)

        # All windows in a run overlap, so its duplicates cover one contiguous range of columns.
        is_duplicate = np.zeros(aligned.shape, bool)
        for offset in range(max_offset + 1):
            rows = np.flatnonzero((offsets - counts < offset) & (offset <= offsets))
            group_ids = forward.classes(self.length - offset) << 32 | backward.classes(
                LEAD + offset
            )
            duplicate_rows = rows[_exceeds_group_min(group_ids[rows], doc_ids[rows])]
            is_duplicate[
                duplicate_rows, max_offset - offset : max_offset - offset + self.length
            ] = True
        has_duplicate = is_duplicate.any(axis=1)
        content = Texts(
            aligned[is_duplicate],
            sizes_to_bounds(is_duplicate[has_duplicate].sum(axis=1)),
        )
        return pa.table(
            {
                "doc_id": doc_ids[has_duplicate],
                "start": (starts + offsets - max_offset + is_duplicate.argmax(axis=1))[
                    has_duplicate
                ],
                "content": content.to_arrow().cast(pa.binary()),
            }
        )

    def _blocks(
        self, texts: Texts, doc_ids: np.ndarray, splitter_leads: np.ndarray
    ) -> pa.RecordBatch:
        runs = np.hstack(list(self._routed(texts, doc_ids, splitter_leads)))
        buckets, doc_indices, starts, counts, offsets = runs[
            :, np.argsort(runs[0], kind="stable")
        ]
        metadata = np.stack(
            [doc_ids[doc_indices], starts - texts.bounds[doc_indices], counts, offsets],
            axis=1,
        )
        sizes = counts + self.length - 1
        width = 2 * self.length - LEAD
        rows = sliding_window_view(np.pad(texts.data, (0, width)), width)[starts]
        content = rows[_prefix_mask(sizes, width)]
        bounds = sizes_to_bounds(sizes)

        # Most metadata bytes are zero and compress best when transposed into byte planes.
        planes = metadata.astype("<i8").view(np.uint8).T
        compress = zstandard.ZstdCompressor(level=_LEVEL).compress
        bucket_starts = np.flatnonzero(run_starts(buckets))
        bucket_ranges = list(pairwise([*bucket_starts.tolist(), len(buckets)]))
        blocks = {
            "numbers": [
                compress(planes[:, start:stop].tobytes())
                for start, stop in bucket_ranges
            ],
            "content": [
                compress(content[bounds[start] : bounds[stop]])
                for start, stop in bucket_ranges
            ],
        }
        columns = {
            name: pa.array(values, pa.binary()) for name, values in blocks.items()
        }
        return pa.record_batch(
            {"bucket": buckets[bucket_starts].astype(np.int32), **columns}
        )

    def _stretches(self, texts: Texts) -> np.ndarray:
        """Return one column per run: text index, start, window count and anchor offset."""
        anchors = compute_anchors(texts.data, self.length)
        is_start = run_starts(anchors)
        boundaries = np.concatenate([texts.bounds, texts.bounds - self.length + 1])
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
        starts = np.flatnonzero(is_start)
        doc_indices = np.searchsorted(texts.bounds, starts, "right") - 1
        fields = [
            doc_indices,
            starts,
            np.diff(starts, append=len(is_start)),
            anchors[starts] - starts,
        ]
        return np.stack(fields).compress(
            starts + self.length <= texts.bounds[doc_indices + 1], axis=1
        )

    def _routed(
        self, texts: Texts, doc_ids: np.ndarray, splitter_leads: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield runs prefixed with their bucket. Runs that share a splitter's lead may be split."""
        runs = self._stretches(texts)
        run_leads = sliding_window_view(texts.data, LEAD)[runs[1] + runs[3]]
        run_leads = run_leads.view(splitter_leads.dtype).ravel()
        buckets = np.searchsorted(splitter_leads, run_leads)
        is_tied = buckets < len(splitter_leads)
        is_tied[is_tied] = splitter_leads[buckets[is_tied]] == run_leads[is_tied]
        yield np.vstack([buckets, runs]).compress(~is_tied, axis=1)

        runs = runs.compress(is_tied, axis=1)
        for batch_slice in row_slices(sizes_to_bounds(runs[2]), _WINDOWS_PER_STEP):
            doc_indices, first_windows, counts, offsets = runs[:, batch_slice]
            doc_indices = np.repeat(doc_indices, counts)
            anchors = np.repeat(first_windows + offsets, counts)
            starts = ranges(first_windows, counts)
            windows = sliding_window_view(texts.data, self.length)[starts]
            keys = window_keys(windows, anchors - starts, doc_ids[doc_indices])
            buckets = np.searchsorted(self.splitters, keys)
            splits = np.flatnonzero(run_starts(anchors, buckets))
            counts = np.diff(splits, append=len(starts))
            yield np.stack(
                [
                    buckets[splits],
                    doc_indices[splits],
                    starts[splits],
                    counts,
                    (anchors - starts)[splits],
                ]
            )

    def _unpack(self, blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decompress a bucket into its metadata and a matrix of runs aligned on their anchors.

        The bucket's lower splitter is appended as an extra row. It is a window from a real document
        and represents all equal windows below the boundary, whose doc_ids are smaller than those of
        their copies in this bucket.
        """
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [
            np.frombuffer(decompress(block), np.uint8)
            for block in blocks["numbers"].to_pylist()
        ]
        metadata = (
            np.hstack([p.reshape(8 * _FIELDS, -1) for p in planes]).T.copy().view("<i8")
        )
        content = [decompress(block) for block in blocks["content"].to_pylist()]
        if bucket := blocks["bucket"][0].as_py():
            (splitter,) = self.splitters[bucket - 1 : bucket].view(
                _key_layout(self.length)
            )
            metadata = np.vstack(
                [metadata, [splitter["doc_id"] ^ _SIGN_BIT, 0, 1, splitter["offset"]]]
            )
            content.append(splitter["window"].tobytes())

        width = 2 * self.length - LEAD
        left_padding = self.length - LEAD - metadata[:, 3]
        content_mask = _prefix_mask(
            left_padding + metadata[:, 2] + self.length - 1, width
        )
        content_mask ^= _prefix_mask(left_padding, width)
        aligned = np.zeros(content_mask.shape, np.uint8)
        aligned[content_mask] = np.frombuffer(b"".join(content), np.uint8)
        return metadata.T, aligned


def _prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, bool).take(counts, axis=0)


def _exceeds_group_min(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return whether each doc_id exceeds the minimum doc_id in its group."""
    distinct, group_indices = np.unique(group_ids, return_inverse=True)
    min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_indices, doc_ids)
    return doc_ids > min_doc_ids[group_indices]
