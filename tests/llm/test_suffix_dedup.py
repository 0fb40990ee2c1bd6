import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    load_fixture_texts,
)
from tests.support import assert_same_rows, get_fixture_dir
from wardlake.llm import suffix_buckets
from wardlake.llm.chunks import CHUNK_BYTES
from wardlake.llm.queries import repeated_passage_report
from wardlake.llm.suffix_buckets import Buckets, compute_anchors, window_keys
from wardlake.llm.suffix_dedup import remove_repeated_passages
from wardlake.llm.suffix_sorting import multikey_quicksort


def reference_suffix_dedup(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_id_by_window.update(
            (data[i : i + length], doc_id) for i in range(len(data) - length + 1)
        )
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if doc_id is not None and min_id_by_window[data[i : i + length]] < doc_id:
                removal_mask[i : i + length] = b"\x01" * length
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": sum(removal_mask),
            "n_spans": sum(is_removed for is_removed, _ in groupby(removal_mask)),
            "kept": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }


def cut(spark, texts, doc_ids=None, **options):
    result_df = remove_repeated_passages(documents(spark, texts, doc_ids), **options)
    return result_df.withColumn("n_spans", F.size("spans")).drop("text", "spans")


@pytest.mark.parametrize("rows, width", [(0, 5), (1, 5), (3000, 3), (3000, 21)])
def test_quicksort_orders_rows_bytewise(rows, width):
    strings = np.random.default_rng(0).choice(
        np.uint8([0, 255]), (rows, width), p=[0.9, 0.1]
    )
    order = multikey_quicksort(strings)
    assert sorted(order) == list(range(rows))
    assert strings[order].tolist() == sorted(strings.tolist())


@pytest.mark.parametrize(
    "length, bucket_bytes", [(50, 1 << 22), (50, 700), (16, 2000), (23, 900)]
)
def test_result_matches_brute_force_regardless_of_bucket_boundaries(
    spark, length, bucket_bytes
):
    rng = random.Random(length)
    source = prose(0, 300) + " é語" * 30

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([length - 1, length, length + 1, 120])]

    texts = [
        "#".join(sample_excerpt() for _ in range(rng.randrange(5))) for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\x00" * 70,
        "\x00" * 60,
        *[prose(1, 12)] * 200,
    ]
    doc_ids = rng.sample(range(-500, 500), len(texts))
    texts += [source[:200], source[300:500], source[300:500], source]
    doc_ids += [1 << 62, 1 << 62, 1 << 62, None]
    actual_df = cut(spark, texts, doc_ids, length=length, bucket_bytes=bucket_bytes)
    assert_same_rows(
        actual_df, list(reference_suffix_dedup(zip(doc_ids, texts), length))
    )


def test_chunk_size_scales_with_bucket_count_without_missing_duplicates(monkeypatch):
    monkeypatch.setattr(suffix_buckets, "CHUNK_BYTES", 100)
    text = prose(3, 2000).encode()[:7000]
    sample = np.frombuffer(text[:200], np.uint8)
    keys = window_keys(
        sample.reshape(4, 50), compute_anchors(sample, 50)[::50] % 50, np.ones(4, int)
    )
    buckets = Buckets(50, np.sort(keys))
    batches = list(
        buckets.deal([pa.record_batch({"doc_id": [1, 2], "text": [text, text]})])
    )
    assert len(batches) == 2

    blocks = pa.Table.from_batches(batches)
    removed = set()
    for bucket in set(blocks["bucket"].to_pylist()):
        for row in buckets.search(
            blocks.filter(blocks["bucket"].to_numpy() == bucket)
        ).to_pylist():
            removed |= {
                (row["doc_id"], row["start"] + n) for n in range(len(row["content"]))
            }
    assert removed == {(2, offset) for offset in range(len(text))}


def test_finds_duplicate_passage_across_chunk_boundary(spark):
    long_text = prose(2, 330_000)
    passage = long_text[CHUNK_BYTES - 20 : CHUNK_BYTES + 30]
    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, [passage, long_text]))
    )
    assert actual[0]["spans"] == []
    assert actual[1]["spans"] == [{"start": CHUNK_BYTES - 20, "end": CHUNK_BYTES + 30}]


def test_report_matches_brute_force(spark):
    actual = collect_by_doc_id(
        repeated_passage_report(spark, get_fixture_dir("sf0.001"))
    )
    for row in reference_suffix_dedup(load_fixture_texts("sf0.001").items(), 50):
        digest = hashlib.sha256(row.pop("kept")).hexdigest()
        assert actual[row["doc_id"]] == row | {"kept_sha256": digest}
