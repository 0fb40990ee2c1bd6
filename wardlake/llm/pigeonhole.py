"""Match 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

If the bits are split into m partitions whose thresholds sum to distance - m + 1, two matching
fingerprints are within the threshold in at least one partition; -1 skips a partition (Qin et
al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are chosen per fingerprint to
minimise estimated cost. The statistics affect only performance: any allocation finds every match.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import join_lookup
from wardlake.storage.scratch import materialize

BITS = 64
MEMBERS_PER_SLICE = 1024

# Up to this many fingerprints, 21-bit keys are selective enough. Above it, 32-bit keys are cheaper.
_THREE_PARTITION_LIMIT = 1 << 22
_HISTOGRAM_BITS = 11
_ROWS_PER_BATCH = 1024
_BUCKET_COLUMNS = ["partition", "key"]


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with a histogram of corpus values for each block of those bits."""

    bits: list[int]
    histograms: list[np.ndarray]

    @property
    def mask(self) -> int:
        """The partition's bit mask, as a signed 64-bit integer."""
        return _bit_mask(self.bits)

    def flips(self, radius: int) -> np.ndarray:
        """Return all XOR masks that flip up to `radius` of the partition's bits."""
        subsets = (
            bits for size in range(radius + 1) for bits in combinations(self.bits, size)
        )
        return np.array([_bit_mask(bits) for bits in subsets], np.int64)

    def distance_tables(self, distance: int) -> list[np.ndarray]:
        """Return, per block and value, the corpus fraction at distances 0 through `distance`."""
        tables = []
        for counts in self.histograms:
            values, freqs = np.arange(len(counts)), counts / max(1, counts.sum())
            flips = [
                values[np.bitwise_count(values) == radius]
                for radius in range(distance + 1)
            ]
            tables.append(
                np.stack([freqs[values ^ masks[:, None]].sum(0) for masks in flips], 1)
            )
        return tables


class ProbePlanner:
    """Selects and enumerates the buckets to probe for each fingerprint."""

    def __init__(self, partitions: list[BitPartition], corpus_size: int, distance: int):
        self.partitions = partitions
        self._corpus_size = corpus_size
        self._distance = distance
        self._tables = [partition.distance_tables(distance) for partition in partitions]
        self._flips: dict[tuple[int, int], np.ndarray] = {}

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probes plus candidates per partition, fingerprint and threshold (from -1)."""
        radii = range(self._distance + 1)
        costs = np.zeros((len(self.partitions), len(fingerprints), len(radii) + 1))
        for cost, partition, tables in zip(costs, self.partitions, self._tables):
            # Assume the blocks are independent and convolve their distance distributions.
            pmf = np.eye(1, len(radii))
            for block, table in zip(_blocks(partition.bits), tables):
                block_pmf = table[_extract_bits(fingerprints, block)]
                pmf = np.stack(
                    [(pmf[:, : r + 1] * block_pmf[:, r::-1]).sum(1) for r in radii], 1
                )
            probe_counts = [math.comb(len(partition.bits), radius) for radius in radii]
            cost[:, 1:] = np.cumsum(self._corpus_size * pmf + probe_counts, axis=1)
        return costs

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of (fingerprint, partition, key) rows, one row per bucket to probe."""
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                fingerprints = (
                    batch["fingerprint"].slice(start, _ROWS_PER_BATCH).to_numpy()
                )
                for partition_id, radii in enumerate(
                    allocate_thresholds(self.costs(fingerprints))
                ):
                    for radius in np.unique(radii[radii >= 0]).tolist():
                        yield self._visits(
                            fingerprints[radii == radius], partition_id, radius
                        )

    def _visits(
        self, fingerprints: np.ndarray, partition_id: int, radius: int
    ) -> pa.RecordBatch:
        partition = self.partitions[partition_id]
        if (partition_id, radius) not in self._flips:
            self._flips[partition_id, radius] = partition.flips(radius)
        keys = (fingerprints & partition.mask)[:, None] ^ self._flips[
            partition_id, radius
        ]
        return pa.record_batch(
            {
                "fingerprint": np.repeat(fingerprints, keys.shape[1]),
                "partition": np.full(keys.size, partition_id, np.int32),
                "key": keys.ravel(),
            }
        )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the thresholds that minimise `ProbePlanner.costs`, by partition and fingerprint.

    A threshold t uses t + 1 units of a budget of exactly distance + 1. Dynamic programming over
    the partitions tracks the minimum cost for each number of units.
    """
    _, num_rows, num_options = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[:, : units + 1] + min_costs[:, units::-1]
            for units in range(num_options)
        ]
        backpointers.append(np.stack([total.argmin(1) for total in totals], 1))
        min_costs = np.stack([total.min(1) for total in totals], 1)
    remaining = np.full(num_rows, num_options - 1)
    allocations = []
    for best_units in reversed(backpointers):
        allocations.append(best_units[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def group_correlated_bits(
    cooccurrence: np.ndarray, corpus_size: int, num_groups: int
) -> list[list[int]]:
    """Split the bits into `num_groups` evenly sized groups based on their co-occurrence counts.

    Correlated bits are grouped together. When they produce a skewed bucket, the other partitions
    remain selective, so the threshold allocation can favour those instead.
    """
    joint_probs = cooccurrence / max(1, corpus_size)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    unused, groups = list(range(BITS)), []
    for remaining_groups in range(num_groups, 0, -1):
        group: list[int] = []
        for _ in range(len(unused) // remaining_groups):
            group.append(
                unused.pop(abs_corr[np.ix_(unused, group or unused)].sum(1).argmax())
            )
        groups.append(group)
    return groups


def find_similar_fingerprints(
    df: DataFrame,
    distance: int,
    num_partitions: int | None = None,
    members_per_slice: int = MEMBERS_PER_SLICE,
) -> DataFrame:
    """Pair each `fingerprint` with arrays of its smaller `neighbours` within `distance`.

    `df` must be materialized and hold distinct fingerprints. A neighbour may appear more than once.
    Skewed buckets are salted into slices for different tasks, with probes replicated to each slice.
    """
    df = df.select("fingerprint")
    fingerprint = F.col("fingerprint")
    planner = _fit_planner(df, distance, num_partitions)
    keys = F.array(
        *(fingerprint.bitwiseAND(partition.mask) for partition in planner.partitions)
    )
    entries = df.select(
        fingerprint.alias("member"), F.posexplode(keys).alias(*_BUCKET_COLUMNS)
    )
    probes = df.mapInArrow(
        planner.probes, "fingerprint bigint, partition int, key bigint"
    )

    slice_counts = entries.groupBy(*_BUCKET_COLUMNS).agg(
        F.ceil(F.count("*") / members_per_slice).alias("slices")
    )
    skewed_buckets = materialize(slice_counts.filter("slices > 1"))
    num_slices = F.coalesce("slices", F.lit(1))
    buckets = (
        join_lookup(entries, skewed_buckets, _BUCKET_COLUMNS)
        .groupBy(
            *_BUCKET_COLUMNS, F.pmod(F.xxhash64("member"), num_slices).alias("slice")
        )
        .agg(F.collect_list("member").alias("members"))
    )
    salts = F.explode(F.sequence(F.lit(0), num_slices - 1))
    salted_probes = join_lookup(probes, skewed_buckets, _BUCKET_COLUMNS).withColumn(
        "slice", salts
    )

    def is_neighbour(member: Column) -> Column:
        return (member < fingerprint) & (
            F.bit_count(member.bitwiseXOR(fingerprint)) <= distance
        )

    neighbours = F.filter("members", is_neighbour).alias("neighbours")
    matches = salted_probes.join(buckets, [*_BUCKET_COLUMNS, "slice"]).select(
        fingerprint, neighbours
    )
    return matches.filter(F.size("neighbours") > 0)


def _fit_planner(
    df: DataFrame, distance: int, num_partitions: int | None
) -> ProbePlanner:
    corpus_size = df.count()
    num_groups = num_partitions or max(
        3 if corpus_size <= _THREE_PARTITION_LIMIT else 2, math.ceil((distance + 1) / 2)
    )

    def count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
        bits = (fingerprints[:, None] >> np.arange(BITS) & 1).astype(float)
        return (bits.T @ bits).astype(np.int64)

    groups = group_correlated_bits(
        _aggregate_counts(df, count_bit_pairs, (BITS, BITS)), corpus_size, num_groups
    )
    blocks = [block for group in groups for block in _blocks(group)]
    num_bins = 1 << _HISTOGRAM_BITS

    def count_block_values(fingerprints: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(_extract_bits(fingerprints, b), minlength=num_bins)
                for b in blocks
            ]
        )

    histograms = iter(
        _aggregate_counts(df, count_block_values, (len(blocks), num_bins))
    )
    partitions = [
        BitPartition(group, [next(histograms) for _ in _blocks(group)])
        for group in groups
    ]
    return ProbePlanner(partitions, corpus_size, distance)


def _aggregate_counts(
    df: DataFrame, count_fn: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Sum a fixed-size count matrix over all fingerprints, first within each task, then by cell."""

    def partial_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = (count_fn(batch["fingerprint"].to_numpy()) for batch in batches)
        counts = sum(batch_counts, np.zeros(shape, np.int64)).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    cell_totals = (
        df.mapInArrow(partial_aggregate, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
    )
    matrix = np.zeros(shape, np.int64)
    for cell, total in cell_totals.collect():
        matrix.flat[cell] = total
    return matrix


def _blocks(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _extract_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _bit_mask(bits: list[int] | tuple[int, ...]) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)
