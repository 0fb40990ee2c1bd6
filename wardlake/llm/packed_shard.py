"""A file format for token ids, bit-packed at the minimum width the vocabulary allows.

All numbers are little-endian, and the tables and the footer hold 64-bit integers.

    blocks          ids of `width` bits, least significant bit first; every block is byte-aligned
    block table     per block: the position of its first id, and its offset in the file
    document table  per document: its doc_id, and the position of its first id
    footer          width, id count, block count, document count, then the magic bytes
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

_MAGIC = b"WLTOKEN1"
_FOOTER = "<4q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_TABLE_ROW_BYTES = 16

# Eight ids of any width fill a whole number of bytes, so ids are packed eight at a time.
_IDS_PER_GROUP = 8


def id_width(vocabulary_size: int) -> int:
    """Return the bit width needed for ids 0 to `vocabulary_size` - 1."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack ids of up to 32 bits, zero-padding to a multiple of eight ids."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << width:
        raise ValueError(f"An id does not fit in {width} bits")
    groups = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((len(groups), width), np.uint8)
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * width, 8)
        shifted = (groups[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte in range((shift + width + 7) // 8):
            packed[:, byte_offset + byte] |= shifted[:, byte]
    return packed.tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    """Decode the output of `pack`, including any padding ids."""
    ids = np.empty((len(packed) // width, _IDS_PER_GROUP), "<u4")
    padded = packed + bytes(width + 8)
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * width, 8)
        words = np.ndarray(
            len(ids), "<u8", padded, offset=byte_offset, strides=(width,)
        )
        ids[:, lane] = (words >> shift) & ((1 << width) - 1)
    return ids.ravel()


class ShardWriter:
    """Appends documents to a stream block by block; only the two tables stay in memory."""

    def __init__(self, stream: BinaryIO, width: int):
        self._stream, self._width = stream, width
        self._blocks: list[tuple[int, int]] = []
        self._documents: list[np.ndarray] = []
        self.n_tokens = self.n_documents = 0

    def add_block(
        self, doc_ids: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Write a block of token ids, where document i has `ids[bounds[i]:bounds[i + 1]]`."""
        self._blocks.append((self.n_tokens, self._stream.tell()))
        self._documents.append(np.column_stack([doc_ids, self.n_tokens + bounds[:-1]]))
        self._stream.write(pack(ids, self._width))
        self.n_tokens += len(ids)
        self.n_documents += len(doc_ids)

    def finish(self) -> None:
        """Write the tables and the footer."""
        for table in (self._blocks, *self._documents):
            self._stream.write(np.asarray(table, "<i8").tobytes())
        counts = (self.n_tokens, len(self._blocks), self.n_documents)
        self._stream.write(struct.pack(_FOOTER, self._width, *counts, _MAGIC))


class ShardReader:
    """Random access to a shard. Document `doc_ids[i]` is `read(bounds[i], bounds[i + 1])`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = max(0, file.size() - _FOOTER_BYTES)
        footer = file.read_at(_FOOTER_BYTES, footer_offset)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("Not a complete token shard")
        self.width, self.n_tokens, n_blocks, n_documents, _ = struct.unpack(
            _FOOTER, footer
        )
        size = (n_blocks + n_documents) * _TABLE_ROW_BYTES
        tables = np.frombuffer(file.read_at(size, footer_offset - size), "<i8").reshape(
            -1, 2
        )
        self._block_bounds = np.append(tables[:n_blocks, 0], self.n_tokens)
        self._block_offsets = tables[:n_blocks, 1]
        self.doc_ids = tables[n_blocks:, 0].copy()
        self.bounds = np.append(tables[n_blocks:, 1], self.n_tokens)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions [`start`, `stop`), reading only the required byte ranges."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"The shard has no ids {start} to {stop}")
        parts = [np.empty(0, "<u4")]
        while start < stop:
            block = np.searchsorted(self._block_bounds, start, "right") - 1
            count = min(stop, self._block_bounds[block + 1]) - start
            group, n_skipped = divmod(start - self._block_bounds[block], _IDS_PER_GROUP)
            size = (
                (n_skipped + count + _IDS_PER_GROUP - 1) // _IDS_PER_GROUP * self.width
            )
            packed = self._file.read_at(
                size, self._block_offsets[block] + group * self.width
            )
            parts.append(unpack(packed, self.width)[n_skipped : n_skipped + count])
            start += count
        return np.concatenate(parts)
