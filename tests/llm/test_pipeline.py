import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import collect_by_doc_id, supplied
from tests.support import run_jobs, get_fixture_dir
from wardlake.llm import queries

TABLES = ("documents", "labels", "benchmark")
COPY, NEAR_COPY, JUNK, QUOTING, NULL = range(5000, 5005)


@pytest.fixture(scope="module")
def original():
    high_quality_ids = {row["doc_id"] for row in supplied("labels") if row["quality"]}
    docs = (doc for doc in supplied("documents") if doc["doc_id"] in high_quality_ids)
    return next(doc for doc in docs if doc["n_chars"] > 8000)


@pytest.fixture(scope="module")
def steps(spark, original, tmp_path_factory):
    """Return the rows before and after each stage for a corpus with synthetic test cases."""
    text = original["text"]
    benchmark_text = supplied("benchmark")[0]["text"]
    synthetic_texts = {
        COPY: text,
        NEAR_COPY: f"{text}\nand one more",
        JUNK: text.replace(" ", "### "),
        QUOTING: " ".join([*reversed(text.split()), benchmark_text]),
        NULL: None,
    }
    tables = {name: supplied(name) for name in TABLES}
    tables["documents"] += [
        {"doc_id": doc_id, "text": content}
        for doc_id, content in synthetic_texts.items()
    ]
    conflicting_columns = {
        "score": "theirs",
        "n_dropped": "theirs",
        "contaminated": "theirs",
    }
    tables["documents"] = [doc | conflicting_columns for doc in tables["documents"]]
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")

    stage_inputs = []

    def with_input_capture(stage):
        def run(spark, docs, sf_dir):
            stage_inputs.append(collect_by_doc_id(docs))
            return stage(spark, docs, sf_dir)

        return run

    stages = [
        (name, with_input_capture(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", stages)
        encoded = collect_by_doc_id(corpus_pipeline.run(spark, str(data_dir)))
    return [*stage_inputs, encoded]


def test_synthetic_documents_are_dropped_at_expected_stages(steps, original):
    def count_stages_reached(doc_id):
        return sum(doc_id in rows for rows in steps)

    doc_ids = (JUNK, COPY, NEAR_COPY, QUOTING, original["doc_id"])
    assert list(map(count_stages_reached, doc_ids)) == [1, 3, 3, 4, 6]


def test_only_line_removal_modifies_retained_rows(steps):
    for before, after in [steps[0:2], steps[2:4], steps[3:5]]:
        assert all(
            list(row.items()) == list(before[doc_id].items())
            for doc_id, row in after.items()
        )
    before, after = steps[1:3]
    changed = [row for doc_id, row in after.items() if row != before[doc_id]]
    assert after.keys() == before.keys() and changed
    for row in changed:
        assert row == before[row["doc_id"]] | {
            "text": row["text"],
            "n_chars": len(row["text"]),
        }


def test_retained_documents_are_encoded_losslessly(steps):
    assert steps[5].keys() == steps[4].keys() and len(steps[5]) > 600
    assert all(row["decodes_to_text"] for row in steps[5].values())


def test_all_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{get_fixture_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    jobs = {"pipeline": corpus_pipeline.run}
    jobs |= {
        name: job for name, job in vars(queries).items() if name.endswith("_report")
    }
    futures = run_jobs(spark, str(tmp_path), jobs, jobs)
    assert [future.result() for future in futures.values()] == [[]] * 11
