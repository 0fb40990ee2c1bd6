import statistics
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    supplied,
)
from tests.support import get_fixture_dir
from wardlake.llm.quality_classifier import score_quality, train_quality_model
from wardlake.llm.queries import quality_score_report


@pytest.fixture(scope="module")
def report(spark):
    return collect_by_doc_id(quality_score_report(spark, get_fixture_dir("sf0.01")))


def make_labels_df(spark, qualities):
    return spark.createDataFrame(list(enumerate(qualities)), "doc_id long, quality int")


def junk(seed, words):
    """Generate synthetic low-quality text."""
    return prose(seed, words).upper().replace(" ", "!! ")


def test_held_out_predictions_are_accurate_and_calibrated(report):
    for doc_id, row in report.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labeled_rows = [
        (report[label["doc_id"]], label["quality"]) for label in supplied("labels")
    ]
    labeled_rows = [(row, quality) for row, quality in labeled_rows if row["held_out"]]
    assert (
        statistics.mean(row["predicted"] == quality for row, quality in labeled_rows)
        >= 0.95
    )
    assert (
        statistics.mean((row["score"] - quality) ** 2 for row, quality in labeled_rows)
        <= 0.04
    )


def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, report, tmp_path
):
    labels = [
        (
            label | {"quality": 1 - label["quality"]}
            if report[label["doc_id"]]["held_out"]
            else label
        )
        for label in supplied("labels")
    ]
    docs = [
        doc | {"lang": "xx", "source": "elsewhere"}
        for doc in reversed(supplied("documents"))
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    assert collect_by_doc_id(quality_score_report(spark, str(tmp_path))) == report


def test_long_texts_are_scored_without_truncation(spark):
    training_texts = [
        make_text(seed, 100) for seed in range(40) for make_text in (junk, prose)
    ]
    model = train_quality_model(
        documents(spark, training_texts), make_labels_df(spark, [0, 1] * 40), 30
    )
    texts = [prose(90, 2000) + junk(91, 100_000), junk(92, 500) + prose(93, 100_000)]
    rows = collect_by_doc_id(score_quality(documents(spark, texts), model))
    assert [rows[doc_id]["predicted"] for doc_id in (0, 1)] == [0, 1]


@pytest.mark.parametrize("qualities", [[], [None, 7], [1] * len(EDGE_CASE_TEXTS)])
def test_all_texts_pass_without_negative_training_examples(spark, qualities):
    docs = documents(spark, EDGE_CASE_TEXTS)
    rows = collect_by_doc_id(
        score_quality(docs, train_quality_model(docs, make_labels_df(spark, qualities)))
    )
    assert all(0.5 <= row["score"] <= 1 for row in rows.values())
