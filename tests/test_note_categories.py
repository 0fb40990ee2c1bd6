import io
import json
import statistics
import urllib.request

import pytest

from tests.support import (
    assert_same_rows,
    get_expected_rows,
    add_delivery,
    read_json_documents,
    collect_rows,
    get_fixture_dir,
    collect_sorted_tuples,
)
from wardlake.functions.clinical import NOTE_CATEGORIES
from wardlake.plans import note_model, note_service


@pytest.mark.parametrize(
    ("scale", "floor"), [("sf0.001", 0.75), ("sf0.01", 0.9), ("sf0.1", 0.9)]
)
def test_accuracy_on_held_out_notes(spark, lake, scale, floor):
    notes = collect_rows(
        note_model.note_category_model(spark, get_fixture_dir(scale), lake.root)
    )
    held_out = [note for note in notes if note["split"] == "test"]
    accuracy = statistics.mean(
        n["predicted_category"] == n["expected_category"] for n in held_out
    )
    assert accuracy >= floor
    assert len(notes) == len(get_expected_rows(get_fixture_dir(scale), "cleaned_notes"))
    assert {note["predicted_category"] for note in notes} <= set(NOTE_CATEGORIES)
    log_entries = read_json_documents(lake.log("note_model_accuracy"))
    assert log_entries == [
        {"test_rows": len(held_out), "accuracy": pytest.approx(accuracy)}
    ]


def make_labelled_notes(*pairs):
    return [
        {"note_category": title, "expected_category": label} for title, label in pairs
    ]


def test_held_out_labels_do_not_leak_into_training(spark, lake, tmp_path):
    add_delivery(
        tmp_path,
        "clinical_notes",
        "2025-11-01",
        make_labelled_notes(("ward walk", "procedure")),
    )
    untrained = note_model.note_category_model(spark, tmp_path, lake.root)
    assert collect_sorted_tuples(untrained.select("split", "predicted_category")) == [
        ("test", "other")
    ]

    train_notes = make_labelled_notes(
        ("ward walk", "progress"), ("going home", "discharge"), (None, "nursing")
    )
    add_delivery(
        tmp_path,
        "clinical_notes",
        "2025-10-31",
        [*train_notes, *make_labelled_notes(("x", "misc"))],
    )
    trained = note_model.note_category_model(spark, tmp_path, lake.root).filter(
        "split = 'test'"
    )
    assert collect_sorted_tuples(trained.select("predicted_category")) == [
        ("progress",)
    ]

    new_notes = spark.createDataFrame(
        [("goinq home",), (None,)], "note_category string"
    )
    predictions = collect_sorted_tuples(note_model.classify(lake, new_notes))
    assert predictions == [(None, "other"), ("goinq home", "discharge")]


def test_falls_back_to_rules_without_llm(spark, awkward_dir):
    notes = note_service.note_category_llm(spark, awkward_dir, model="never called")
    expected = get_expected_rows(awkward_dir, "note_category_rules")
    assert_same_rows(notes, [row | {"decided_by": "rules"} for row in expected])


def test_responses_are_cached_per_model(spark, lake, tmp_path):
    add_delivery(
        tmp_path, "clinical_notes", "2025-02-02", [{"note_category": "ward walk"}]
    )
    for model in ("nursing", "progress"):
        notes = note_service.note_category_llm(
            spark, tmp_path, lake.root, lambda _: model, model
        )
        assert notes.first().standard_category == model


def test_only_titles_without_a_response_are_retried(spark, lake, tmp_path):
    request_log = tmp_path / "asked.txt"
    # Fake model responses.
    responses = {"ward walk": " Progress\n", "daily lunch": "a meal", "lab call": None}

    def fake_labeller(title):
        with request_log.open("a") as log:
            log.write(f"{title}\n")
        return responses[title]

    titles = ["Ward Walk", "ward walk", "daily lunch", "lab call", None]
    notes = [
        {"note_id": str(n), "note_category": title} for n, title in enumerate(titles)
    ]
    add_delivery(tmp_path, "clinical_notes", "2025-02-02", notes)
    for _ in range(2):
        result = note_service.note_category_llm(
            spark, tmp_path, lake.root, fake_labeller, "small"
        )
        assert [row[2:] for row in collect_sorted_tuples(result)] == [
            ("progress", "model"),
            ("progress", "model"),
            ("other", "model"),
            ("lab_review", "rules"),
            ("other", "rules"),
        ]
    assert sorted(request_log.read_text().splitlines()) == sorted(
        [*responses, *["lab call"] * 5]
    )


def test_queries_remaining_titles_after_model_recovers(spark):
    calls = []

    def flaky_labeller(title):
        calls.append(title)
        return "other" if len(calls) > 10 else None

    titles = spark.range(1000).selectExpr("STRING(id) AS note_category")
    assert (
        note_service.query_model(
            titles, flaky_labeller, connections=1, pauses=(0, 0)
        ).count()
        == 997
    )


def test_chat_labeller_sends_title_and_handles_malformed_response(monkeypatch):
    # The endpoint, API key and responses are fake. No network request is made.
    responses = [b'{"choices": [{"message": {"content": "nursing"}}]}', b"<html>"]
    calls = []

    def fake_urlopen(request, timeout):
        calls.append(request)
        return io.BytesIO(responses.pop(0))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(note_service.API_KEY_VARIABLE, "made-up")
    labeller = note_service.ChatLabeller("https://labels.example/chat", "small")
    assert [labeller("night shift"), labeller("night shift")] == ["nursing", None]
    assert json.loads(calls[0].data)["messages"][-1]["content"] == "night shift"
    assert calls[0].get_header("Authorization") == "Bearer made-up"
