"""What the operators that add columns make of empty frames, repeated rows and clashing names."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows, collect_rows
from wardlake.llm import byte_bpe
from wardlake.llm.decontamination import decontaminate
from wardlake.llm.line_dedup import drop_common_lines
from wardlake.llm.personal_data import find_personal_data, train_tagger
from wardlake.llm.quality_classifier import Dictionaries, QualityModel, score_quality
from wardlake.llm.quality_rules import apply_quality_rules
from wardlake.llm.queries import BYTE_RANKS, tokenizer_file
from wardlake.llm.simhash import drop_near_duplicates
from wardlake.llm.suffix_dedup import remove_repeated_passages
from wardlake.session import run_concurrently

CONFLICTING_COLUMNS = "ids Spans score kept n_words n_lines row batch start fingerprint root words".split()

QUALITY_MODEL = QualityModel(Dictionaries(b"", prose(0, 30).encode()), [0, 1, 1])

OPERATORS = {
    "encoding": lambda docs: byte_bpe.encode(
        docs,
        byte_bpe.Vocabulary.from_rank_file(tokenizer_file(BYTE_RANKS)),
        round_trip=True,
    ),
    "decontamination": lambda docs: decontaminate(
        docs, documents(docs.sparkSession, [prose(0, 12)]).toDF("item_id", "text")
    ),
    "lines": lambda docs: drop_common_lines(docs, min_docs=2, batches=1),
    "personal data": lambda docs: find_personal_data(
        docs, train_tagger([("plain", [])], steps=5)
    ),
    "classifier": lambda docs: score_quality(docs, QUALITY_MODEL),
    "rules": lambda docs: apply_quality_rules(docs, []),
    "near duplicates": drop_near_duplicates,
    "passages": remove_repeated_passages,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_operator_handles_edge_case_dataframes(spark, operator):
    base_df = documents(
        spark, [prose(0, 30), prose(0, 30), None, prose(0, 20)], [1, 1, 2, None]
    )
    conflict_df = base_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs"))
    )
    input_dfs = [base_df, conflict_df, documents(spark, []), documents(spark, [None])]
    base_rows, conflict_rows, empty_rows, null_text_rows = run_concurrently(
        spark, [lambda docs=docs: collect_rows(operator(docs)) for docs in input_dfs]
    )
    assert (len(base_rows), len(empty_rows), len(null_text_rows)) == (4, 0, 1)
    first, second = (row for row in base_rows if row["doc_id"] == 1)
    assert first == second
    passthrough = {
        name: "theirs" for name in CONFLICTING_COLUMNS if name.lower() not in first
    }
    assert_same_rows(conflict_rows, [row | passthrough for row in base_rows])
