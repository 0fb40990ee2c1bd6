import statistics

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    uses_python_udf,
    load_fixture_texts,
)
from tests.support import collect_rows, get_fixture_dir, collect_sorted_tuples
from wardlake.llm.license_model import (
    UNKNOWN,
    generate_synthetic_paragraphs,
    train_license_model,
)
from wardlake.llm.license_scan import classify_paragraphs, scan_licenses
from wardlake.llm.queries import license_report

# None of these sentences appear in the training data.
UNSEEN_NOTICES = {
    "The code in this folder may be reused under the MIT license, see above.": "MIT",
    "# Copyright 2020\n# Offered under the Apache\n# License (version 2.0)": "Apache",
    "You may copy it according to the GNU General Public License v2.": "GPL",
    "Linking is allowed by the GNU Lesser General Public License v2.1.": "LGPL",
    "Our server falls under the GNU Affero General Public License.": "AGPL",
    "Photo by a volunteer, CC BY-SA 3.0": "CC-BY-SA",
    "Figures: CC BY-NC-SA 2.5": "CC-BY-NC",
    "Data shared as CC BY 4.0 by the institute.": "CC-BY",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2024 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "He lost his driving license in general and was released under caution.": UNKNOWN,
    "The Apache helicopter is a version of an older design.": UNKNOWN,
    "Licensed under the Example Community License.": UNKNOWN,
    "Human rights are not reserved for a few.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model():
    return train_license_model()


def test_detects_unseen_notices_without_false_positives(spark, model):
    result_df = scan_licenses(
        documents(spark, [*UNSEEN_NOTICES, *EDGE_CASE_TEXTS]), model
    )
    expected = [*UNSEEN_NOTICES.values(), *[UNKNOWN] * len(EDGE_CASE_TEXTS)]
    assert collect_sorted_tuples(result_df.select("doc_id", "license")) == list(
        enumerate(expected)
    )
    assert not uses_python_udf(result_df)


def test_confidence_is_calibrated_on_held_out_paragraphs(spark, model):
    texts, families = zip(*generate_synthetic_paragraphs(40, seed=1))
    rows = collect_rows(classify_paragraphs(documents(spark, texts), model))
    for is_confident, expected_accuracy in [(True, 1), (False, 0)]:
        group = [row for row in rows if (row["confidence"] >= 0.5) == is_confident]
        accuracy = statistics.mean(
            row["family"] == families[row["doc_id"]] for row in group
        )
        assert accuracy == pytest.approx(expected_accuracy, abs=0.1)
        assert accuracy == pytest.approx(
            statistics.mean(r["confidence"] for r in group), abs=0.07
        )


def test_reports_each_notice_in_long_document_once(spark, model):
    text = f"Released under the MIT License.\n{prose(0, 100_000)}\n\nLicensed under CC BY-NC 4.0."
    rows = collect_by_doc_id(
        scan_licenses(documents(spark, [text] * 3, [7, 7, None]), model)
    )
    for row in (rows[7], rows[None]):
        assert row["licenses"] == ["CC-BY-NC", "MIT"]
        assert sorted(finding["paragraph"] for finding in row["findings"]) == [0, 2]


def test_report_detects_corpus_licenses_without_false_positives(spark):
    license_markers = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "proprietary",
    }
    actual = collect_by_doc_id(license_report(spark, get_fixture_dir("sf0.01")))
    for doc_id, text in load_fixture_texts().items():
        assert actual[doc_id]["license"] == next(
            (license_markers[m] for m in license_markers if m in text), UNKNOWN
        )
