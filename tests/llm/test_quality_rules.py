import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    uses_python_udf,
    supplied,
    load_fixture_texts,
)
from tests.support import get_fixture_dir
from wardlake.llm.quality_rules import (
    LanguageReference,
    apply_quality_rules,
    evaluate_corpus_quality,
)
from wardlake.llm.queries import quality_rules_report


def reference_counts(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def reference_js_distance(p, q):
    def entropy(probs):
        return -sum(prob * np.log2(prob) for prob in probs if prob)

    return (entropy(np.add(p, q) / 2) - (entropy(p) + entropy(q)) / 2) ** 0.5


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "😀| ", "a\n", " \n"], k=n)) for n in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        " ".join(str(n % 70_000) for n in range(80_000)),
    ]
    evaluated_df = apply_quality_rules(documents(spark, texts), references=[])
    for doc_id, row in collect_by_doc_id(evaluated_df).items():
        assert reference_counts(texts[doc_id]).items() <= row.items()
        assert row["kept"] is not row["base_failed"]
    assert not uses_python_udf(evaluated_df)


def test_distance_rules_use_nearest_language_and_exempt_short_texts(spark):
    english = LanguageReference(
        "en", [0.2, 0.7, 0.05, 0.05, 0.0], {"of": 0.1, "the": 0.3}
    )
    german = LanguageReference("de", english.class_shares, {"der": 0.5})
    texts = ["the Cat, the | of", " ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ")]
    texts.append(" ".join(f"{n}###" for n in range(60)))
    rows = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts), [german, english])
    )
    assert rows[0]["nearest_language"] == "en"
    word_distance = reference_js_distance([0.2, 0.4, 0.4], [0.1, 0.3, 0.6])
    char_distance = reference_js_distance(
        np.array([4, 10, 1, 1, 1]) / 17, english.class_shares
    )
    assert rows[0]["word_distance"] == pytest.approx(word_distance)
    assert rows[0]["character_distance"] == pytest.approx(char_distance)
    assert (rows[1]["kept"], rows[2]["base_failed"], rows[2]["kept"]) == (
        True,
        False,
        False,
    )


def test_reference_aggregates_documents_with_null_language(spark):
    docs = documents(spark, ["a a b c " * 15] * 5 + ["d " * 25, "| " * 50, None])
    _, (reference,) = evaluate_corpus_quality(
        docs.withColumn("lang", F.lit(None)), common_words=2
    )
    assert (reference.language, reference.word_shares) == (None, {"a": 0.4, "b": 0.2})
    assert reference.class_shares == [0.5, 0.5, 0, 0, 0]


def test_rare_languages_share_a_pooled_reference(spark):
    docs = documents(spark, ["a a b c " * 15] * 2 + ["x " * 60, "y " * 60, "z " * 120])
    docs = docs.selectExpr(
        "*", "array('large', 'large', 'small', 'tiny', NULL)[doc_id] AS lang"
    )
    evaluated_df, references = evaluate_corpus_quality(
        docs, min_docs=1, max_languages=1
    )
    assert {reference.language: reference.word_shares for reference in references} == {
        "large": {"a": 0.5, "b": 0.25, "c": 0.25},
        None: {"x": 0.25, "y": 0.25, "z": 0.5},
    }
    nearest_languages = {
        doc_id: row["nearest_language"]
        for doc_id, row in collect_by_doc_id(evaluated_df).items()
    }
    assert nearest_languages == {0: "large", 1: "large", 2: None, 3: None, 4: None}


def test_report_agrees_with_unseen_labels(spark):
    rows = collect_by_doc_id(quality_rules_report(spark, get_fixture_dir("sf0.01")))
    for doc_id, text in load_fixture_texts().items():
        assert reference_counts(text).items() <= rows[doc_id].items()
    labeled_rows = [
        (rows[label["doc_id"]], label["quality"]) for label in supplied("labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for row, quality in labeled_rows
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] == 0
    assert (
        confusion_matrix[0, False] >= 10 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 20
    )
