import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    supplied,
    load_fixture_texts,
)
from tests.support import get_fixture_dir
from wardlake.llm.decontamination import decontaminate
from wardlake.llm.fm_index import PADDING, FmIndex, suffix_array
from wardlake.llm.queries import contamination_report


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def build_reference_matcher(items, window=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                str(item_id)
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))

    def match_text(text):
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        return len(words), len(hit_positions), sorted(item_ids), bool(hit_positions)

    return match_text


def make_benchmark_df(spark, texts, item_ids=None):
    return documents(spark, texts, item_ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("alphabet", [1, 2, 40])
def test_fm_index_matches_linear_scan(alphabet):
    text = np.random.default_rng(alphabet).integers(1, alphabet + 1, 500).tolist()
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(501), key=lambda i: terminated[i:]
    )
    phrases = [text[start : start + 1 + start % 4] for start in range(0, 500, 7)]
    padded = np.array([phrase + [PADDING] * (4 - len(phrase)) for phrase in phrases])
    assert sorted(zip(*FmIndex(np.array(text)).find(padded))) == [
        (row, start)
        for row, phrase in enumerate(phrases)
        for start in range(500)
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "block_bytes": 400}])
def test_hits_match_reference_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(3)
    random_texts = [
        " ".join(rng.choices(["x", "Y,", "é", "É"], k=n)) for n in range(60)
    ]
    items = [
        None,
        "",
        "?!",
        "Two, WORDS",
        "ha " * 12,
        prose(1, 40),
        prose(1, 20),
        *random_texts[3:20],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        prose(1, 3),
        prose(2, 90_000) + " " + prose(1, 30).upper(),
    ]
    actual = collect_by_doc_id(
        decontaminate(
            documents(spark, texts), make_benchmark_df(spark, items), 5, **sizes
        )
    )
    matcher = build_reference_matcher(enumerate(items), 5)
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            row["contaminated"],
        ) == matcher(text)
        assert len(split_words(row["clean_text"])) == row["n_words"] - row["n_hit"]


def test_overlapping_matches_are_merged_and_do_not_cross_documents(spark):
    docs = (
        documents(spark, ["Über: a b-c D. Rest", "x a b", "c y"])
        .coalesce(1)
        .sort("doc_id")
    )
    actual = collect_by_doc_id(
        decontaminate(
            docs, make_benchmark_df(spark, ["a b c", "b c d"], [10, 9]), window=3
        )
    )
    assert actual[0]["spans"] == [{"start": 7, "end": 14}]
    assert (actual[0]["clean_text"], actual[0]["item_ids"]) == (
        "Über: . Rest",
        ["10", "9"],
    )
    assert [actual[doc_id]["clean_text"] for doc_id in (1, 2)] == ["x a b", "c y"]


def test_handles_empty_benchmark_and_null_item_id(spark):
    docs = documents(spark, ["some words"])
    assert not decontaminate(docs, make_benchmark_df(spark, [])).first().contaminated
    null_id_result = decontaminate(
        docs, make_benchmark_df(spark, ["words"], [None])
    ).first()
    assert (null_id_result.n_hit, null_id_result.item_ids) == (1, [])


def test_report_matches_reference(spark):
    actual = collect_by_doc_id(contamination_report(spark, get_fixture_dir("sf0.01")))
    matcher = build_reference_matcher(
        (item["item_id"], item["text"]) for item in supplied("benchmark")
    )
    for doc_id, text in load_fixture_texts().items():
        n_words, n_hit, item_ids, contaminated = matcher(text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected = [doc_id, n_words, n_hit, len(item_ids), digest, contaminated]
        assert list(actual[doc_id].values()) == expected
    assert any(row["contaminated"] for row in actual.values())
