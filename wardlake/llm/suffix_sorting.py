"""In-memory suffix sorting within a task."""

import numpy as np

from wardlake.llm.chunks import sizes_to_bounds, ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each key is eight bytes. Every pass partitions all unsorted groups at once into rows less than,
    equal to and greater than a random pivot. Only rows equal to the pivot advance to their next key.
    """
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    keys = padded.view(">u8").astype(np.uint64).ravel()
    n_keys = padded.shape[1] // 8
    rng = np.random.default_rng(0)

    order, rows = np.empty(len(strings), np.int64), np.arange(len(strings))
    sizes, offsets, depths = np.array([[len(strings)], [0], [0]])
    while rows.size:
        starts = sizes_to_bounds(sizes)[:-1]
        row_keys = keys.take(rows * n_keys + np.repeat(depths, sizes))
        pivots = np.repeat(
            row_keys[starts + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        masks = row_keys < pivots, row_keys == pivots, row_keys > pivots
        n_less, n_equal = (
            np.add.reduceat(mask, starts, dtype=np.int64) for mask in masks[:2]
        )

        rows = np.concatenate([rows.compress(mask) for mask in masks])
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        offsets = np.concatenate(
            [offsets, offsets + n_less, offsets + n_less + n_equal]
        )
        depths = np.concatenate([depths, depths + 1, depths])

        group_done = (sizes <= 1) | (depths == n_keys)
        row_done = np.repeat(group_done, sizes)
        order[ranges(offsets.compress(group_done), sizes.compress(group_done))] = (
            rows.compress(row_done)
        )
        rows = rows.compress(~row_done)
        sizes, offsets, depths = (
            column.compress(~group_done) for column in (sizes, offsets, depths)
        )
    return order


class SortedStrings:
    """The sorted rows of a byte matrix with their longest common prefix (LCP) array."""

    def __init__(self, strings: np.ndarray, order: np.ndarray | None = None):
        self._strings = strings
        self._order = multikey_quicksort(strings) if order is None else order
        self._place = np.empty_like(self._order)
        self._place[self._order] = np.arange(len(strings))
        sorted_rows = strings[self._order]
        mismatches = np.pad(
            sorted_rows[1:] != sorted_rows[:-1], ((0, 0), (0, 1)), constant_values=True
        )
        self._shared = np.pad(mismatches.argmax(axis=1), 1)

    def longest_match(self) -> np.ndarray:
        """Return the length of the longest prefix that each row shares with any other row."""
        return np.maximum(self._shared[:-1], self._shared[1:])[self._place]

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a group id per row, shared by rows whose first `prefix_length` bytes are equal."""
        return np.cumsum(self._shared < prefix_length)[self._place]

    def only(self, mask: np.ndarray) -> "SortedStrings":
        """Return the rows selected by `mask` without re-sorting."""
        new_indices = np.cumsum(mask) - 1
        return SortedStrings(
            self._strings[mask], new_indices[self._order[mask[self._order]]]
        )
