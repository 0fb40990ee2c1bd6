import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    load_fixture_texts,
)
from tests.support import collect_rows, get_fixture_dir, collect_sorted_tuples
from wardlake.llm.pigeonhole import (
    allocate_thresholds,
    find_similar_fingerprints,
    group_correlated_bits,
)
from wardlake.llm.queries import near_duplicate_report
from wardlake.llm.simhash import drop_near_duplicates, fingerprint, group_fingerprints
from wardlake.storage.scratch import materialize


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    values = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    labels = np.array(list(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return dict(zip(fingerprints, labels.tolist()))


def make_chained_fingerprints():
    """Generate one dense cluster of fingerprints, plus chains that flip up to 4 bits per step."""
    rng = random.Random(0)
    fingerprints = [
        sum(1 << bit for bit in rng.sample(range(52, 64), 4)) for _ in range(150)
    ]
    for _ in range(25):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(12):
            flipped_bits = rng.sample(range(64), rng.randrange(5))
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    return np.array(fingerprints, np.uint64)


def make_materialized_df(spark, **columns):
    return materialize(spark.createDataFrame(pa.table(columns)))


def test_fingerprint_is_bitwise_majority_of_shingle_hashes():
    for text in [*EDGE_CASE_TEXTS, "a b c d", prose(0, 70_000)]:
        assert fingerprint((text or "").encode(), 3) % (
            1 << 64
        ) == reference_fingerprint(text)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 50, 5)).cumsum(axis=2) ** 3
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        candidates = [
            option
            for option in product(range(-1, 4), repeat=3)
            if sum(option) == 3 - 3 + 1
        ]
        expected = min(
            candidates, key=lambda option: costs[range(3), row, np.add(option, 1)].sum()
        )
        assert tuple(thresholds) == expected


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(500, 64))
    bits[:, 1::2] = bits[:, [1]]
    assert sorted(group_correlated_bits(bits.T @ bits, 500, 2)[0]) == list(
        range(1, 64, 2)
    )


@pytest.mark.parametrize("distance, partitions", [(3, 2), (3, 4), (6, None)])
def test_finds_all_similar_pairs_when_buckets_are_split(spark, distance, partitions):
    fingerprints = np.unique(make_chained_fingerprints().view(np.int64))
    actual = collect_rows(
        find_similar_fingerprints(
            make_materialized_df(spark, fingerprint=fingerprints),
            distance,
            partitions,
            7,
        )
    )
    assert {
        (row["fingerprint"], neighbour)
        for row in actual
        for neighbour in row["neighbours"]
    } == {
        (left, right)
        for left, right in product(fingerprints.tolist(), repeat=2)
        if right < left and ((left ^ right) % (1 << 64)).bit_count() <= distance
    }


def test_connected_components_are_merged_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("wardlake.llm.simhash.LINKS_PER_TASK", 40)
    fingerprints = make_chained_fingerprints()
    doc_ids = random.Random(1).sample(range(10_000), len(fingerprints))
    components_df = group_fingerprints(
        make_materialized_df(
            spark, doc_id=doc_ids, fingerprint=fingerprints.view(np.int64)
        )
    )
    assert dict(
        collect_sorted_tuples(components_df.drop("fingerprint"))
    ) == reference_components(dict(zip(doc_ids, fingerprints)))


def test_keeps_one_document_per_near_duplicate_group(spark):
    texts = [
        None,
        "",
        prose(1, 2000),
        prose(1, 2001).upper(),
        prose(2, 50),
        prose(2, 50),
        "x",
        "x",
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, [0, 1, 3, 2, 4, 4, 5, None])
    )
    assert collect_sorted_tuples(deduplicated_df.select("doc_id")) == [
        (None,),
        (0,),
        (2,),
        (4,),
        (4,),
        (5,),
    ]


def test_report_matches_brute_force(spark):
    actual = collect_by_doc_id(near_duplicate_report(spark, get_fixture_dir("sf0.001")))
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in load_fixture_texts("sf0.001").items()
    }
    for doc_id, component in reference_components(fingerprints).items():
        assert list(actual[doc_id].values()) == [
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            component,
        ]
