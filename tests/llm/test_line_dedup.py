import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    uses_python_udf,
    load_fixture_texts,
)
from tests.support import assert_same_rows, get_fixture_dir, collect_sorted_tuples
from wardlake.llm.line_dedup import drop_common_lines, drop_common_lines_incremental
from wardlake.llm.line_runs import LineCountStore
from wardlake.llm.queries import line_dedup_report


def reference_line_dedup(rows, min_docs):
    def normalize(line):
        return line.encode().strip().lower()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or len(doc_ids_by_line[normalize(line)]) < min_docs
        ]
        yield {
            "doc_id": doc_id,
            "text": text and "\n".join(retained_lines),
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(retained_lines),
        }


@pytest.mark.parametrize("batches", [1, 3])
def test_dedup_matches_reference_across_batch_counts(spark, any_size, batches):
    rng = random.Random(5)
    lines = [
        "",
        " \t",
        "Menu",
        " MENU\r",
        "École",
        "ÉCOLE",
        "école",
        *map(str, range(150)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "alone\n" * 50,
        "menu\nown\n" * 20_000,
        "twice",
        "twice",
        "menu",
        "x",
    ]
    doc_ids = [*range(len(texts) - 4), 900, 900, None, None]
    cleaned_df = drop_common_lines(documents(spark, texts, doc_ids), 4, batches)
    assert_same_rows(
        cleaned_df, list(reference_line_dedup(list(zip(doc_ids, texts)), 4))
    )
    assert not uses_python_udf(cleaned_df)


def test_line_count_store_persists_runs_and_compacts_by_level(spark, tmp_path):
    levels_per_day, texts = [], []
    for day in range(4):
        store = LineCountStore(spark, str(tmp_path), min_docs=3)
        docs = documents(spark, [f"footer\nday {day}"], [day])
        texts.append(
            drop_common_lines_incremental(docs, store, f"day {day}").first().text
        )
        levels_per_day.append(store.filled_levels)
    assert texts == ["footer\nday 0", "footer\nday 1", "day 2", "day 3"]
    assert levels_per_day == [[0], [1], [0, 1], [2]]
    common_lines_df = store.common_among(
        spark.range(9).selectExpr("binary(string(id)) AS line_hash")
    )
    assert (
        common_lines_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    with pytest.raises(ValueError, match="stops counting at 3"):
        LineCountStore(spark, str(tmp_path), min_docs=5)


def test_reprocessing_batch_is_idempotent(spark, tmp_path):
    store = LineCountStore(spark, str(tmp_path), min_docs=2)
    for _ in range(2):
        cleaned_df = drop_common_lines_incremental(
            documents(spark, ["footer"]), store, "first"
        )
        assert collect_sorted_tuples(cleaned_df) == [(0, "footer", 1, 0)]


def test_report_hashes_deduplicated_text(spark):
    actual = collect_by_doc_id(line_dedup_report(spark, get_fixture_dir("sf0.01")))
    for row in reference_line_dedup(load_fixture_texts().items(), 10):
        digest = hashlib.sha256(row.pop("text").encode()).hexdigest()
        assert actual[row["doc_id"]] == row | {"kept_sha256": digest}
