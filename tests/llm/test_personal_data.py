"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    load_fixture_texts,
)
from tests.support import get_fixture_dir
from wardlake.llm import queries
from wardlake.llm.personal_data import (
    WINDOW_CORE,
    find_personal_data,
    redact_text,
    predict_spans,
    train_tagger,
)
from wardlake.llm.personal_examples import generate_synthetic_examples
from wardlake.llm.personal_patterns import KINDS, find_pattern_spans
from wardlake.llm.sequence_tagger import Tagger

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "card":
            luhn = "".join(
                str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and sum(map(int, luhn)) % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return queries.read_table(spark, get_fixture_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def tagger(corpus):
    return train_tagger(generate_synthetic_examples(corpus))


def small_tagger():
    tagger = Tagger(
        *(v.astype(float) for v in vars(Tagger.untrained(4, 3, 2, 3)).values())
    )
    tagger.transitions[:] = np.random.default_rng(1).normal(size=(3, 3))
    return tagger


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "00255",
        "256.1",
        "4111 11",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(4000)]
    assert [find_pattern_spans(text) for text in texts] == [
        reference_spans(text) for text in texts
    ]
    assert {span.kind for text in texts for span in find_pattern_spans(text)} == set(
        KINDS
    )
    assert find_pattern_spans("@ " + "1" * 300_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    tagger = small_tagger()
    rng = np.random.default_rng(0)
    batch = rng.integers(4, size=(6, 2)), rng.integers(3, size=(6, 2))
    loss, gradients = tagger.loss_and_gradients(*batch)
    for weights, gradient in zip(vars(tagger).values(), gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numerical_gradient = (tagger.loss_and_gradients(*batch)[0] - loss) / 1e-6
            weights[index] -= 1e-6
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-3)


def test_decode_returns_highest_scoring_path_per_text():
    tagger = small_tagger()
    for seed in range(60):
        scores = np.random.default_rng(seed).normal([[2], [0], [0]], 3, (3, 9))

        def find_best_path(start, stop):
            def score_path(path):
                transition_score = tagger.transitions[path[:-1], path[1:]].sum()
                return scores[path, range(start, stop)].sum() + transition_score

            return max(
                map(np.array, product(range(3), repeat=stop - start)), key=score_path
            ).tolist()

        decoded = tagger.decode(scores, np.array([0, 5, 5, 6]))
        assert decoded.tolist() == find_best_path(0, 5) + find_best_path(
            5, 6
        ) + find_best_path(6, 9)


def test_exact_match_recall_and_precision_on_held_out_spans(corpus, tagger):
    texts, labels = zip(*generate_synthetic_examples(corpus, 500, seed=1))
    expected = {(n, span) for n, spans in enumerate(labels) for span in spans}
    predicted = {
        (n, span)
        for n, spans in enumerate(predict_spans(tagger, texts))
        for span in spans
    }
    assert len(predicted & expected) >= 0.95 * len(expected)
    assert len(predicted & expected) >= 0.98 * len(predicted)


def test_spans_are_not_split_at_window_boundaries(tagger):
    starts = range(WINDOW_CORE - 20, WINDOW_CORE + 5)
    texts = [
        f"{prose(0, 90)[: start - 2]}a (030) 555-0199 {prose(1, 60)}"
        for start in starts
    ]
    assert predict_spans(tagger, texts) == [
        [("phone", start, start + 14)] for start in starts
    ]


def test_tagger_detects_spans_missed_by_patterns(spark, tagger):
    text = "😀 write to ann@mail.example or to bob [at] mail [dot] org or call 030-555-0199 today"
    result_df = find_personal_data(
        documents(spark, [text, *EDGE_CASE_TEXTS, prose(3, 90_000)]), tagger
    )
    rows = collect_by_doc_id(result_df.withColumn("redacted", redact_text("#")))
    assert rows[0]["redacted"] == "😀 write to # or to # or call # today"
    kinds = [(span["kind"], span["learned"]) for span in rows.pop(0)["spans"]]
    assert kinds == [("email", False), ("email", True), ("phone", True)]
    assert all(
        not row["spans"] and row["redacted"] == (row["text"] or "")
        for row in rows.values()
    )


def test_report_includes_pattern_spans_and_does_not_flag_clean_documents(
    spark, tagger, monkeypatch
):
    monkeypatch.setattr(queries, "train_tagger", lambda _: tagger)
    actual = collect_by_doc_id(
        queries.personal_data_report(spark, get_fixture_dir("sf0.01"))
    )
    for doc_id, text in load_fixture_texts().items():
        row, spans = actual[doc_id], reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert spans or re.search(r"\b\d{16}\b", text) or not row["spans"]
