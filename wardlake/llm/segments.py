"""Cached tokenization that encodes each distinct word once per task."""

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from wardlake.llm.chunks import Texts

_MAX_CACHED_LENGTH = 48

# Leading bytes of UTF-8 characters that are guaranteed not to be whitespace.
_STARTS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_ENDS_WORD = np.isin(np.arange(256), list(b".,;:!?"))


class SegmentEncoder:
    """Encodes texts by concatenating per-segment token ids, caching up to `capacity` segments.

    Texts are split at the space or line feed before a word and at the punctuation after it. This is
    safe if the tokenizer never merges across those boundaries. Otherwise, disable `by_word`.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        by_word: bool = True,
        capacity: int = 400_000,
    ):
        self._encode = encode
        self._by_word = by_word
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        boundaries = self._cuts(texts)
        segments = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = Texts.of(
            pa.array(self._ids(distinct), pa.large_binary()).take(segments.indices)
        )
        ids = encoded.data.view(np.int32)
        return (
            ids,
            encoded.bounds[np.searchsorted(boundaries, texts.bounds)] // ids.itemsize,
        )

    def _cuts(self, texts: Texts) -> np.ndarray:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._by_word:
            spaces = np.flatnonzero(
                (texts.data[:-1] == ord(" ")) | (texts.data[:-1] == ord("\n"))
            )
            is_boundary[spaces] = _STARTS_VISIBLE[texts.data[spaces + 1]]
            before_punctuation = np.flatnonzero(_ENDS_WORD.take(texts.data[1:]))
            is_boundary[before_punctuation + 1] = _IS_LETTER[
                texts.data[before_punctuation]
            ]
        # Don't split at a text's last byte, since the lookahead byte belongs to the next text.
        is_boundary[texts.bounds - 1] = False
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids(self, segments: list[bytes]) -> list[bytes]:
        token_ids = list(map(self._known.get, segments))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        if len(self._known) + len(cache_misses) > self._capacity:
            self._known.clear()
        encoded = self._encode(
            [segments[index].decode(errors="replace") for index in cache_misses]
        )
        for index, ids in zip(cache_misses, encoded, strict=True):
            token_ids[index] = array("i", ids).tobytes()
            if len(segments[index]) <= _MAX_CACHED_LENGTH:
                self._known[segments[index]] = token_ids[index]
        return token_ids


def batch_joinable_segments(
    segments: Iterable[str], max_batch_size: int
) -> Iterator[list[str]]:
    """Yield batches of segments that can be concatenated without changing their tokenization."""
    batch: list[str] = []
    for segment in segments:
        begins_word = segment[:1] in " \n" and segment[1:2].strip()
        if batch and (len(batch) == max_batch_size or not begins_word):
            yield batch
            batch = []
        batch.append(segment)
    if batch:
        yield batch
