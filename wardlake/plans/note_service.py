"""Classify note titles into standard categories using an external language model.

Titles leave the cluster only if an endpoint is configured. Each distinct title is sent once and the
reply is cached in the lake, keyed by model name. A title that still has no reply after all retries
falls back to the keyword rules and is retried on the next run.
"""

import json
import logging
import os
import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.clinical import NOTE_CATEGORIES, categorize_note_title
from wardlake.functions.dates import utc_to_micros
from wardlake.functions.values import trim_whitespace
from wardlake.operators.schema import empty_dataframe
from wardlake.plans.note_rules import apply_labels, read_titles
from wardlake.sources.records import read_table
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize

# Takes a title and returns the model's reply, or None if the model could not be reached.
Labeller = Callable[[str], str | None]

ENDPOINT_SETTING = "spark.wardlake.labeller.endpoint"
MODEL_SETTING = "spark.wardlake.labeller.model"
API_KEY_VARIABLE = "WARDLAKE_LABELLER_API_KEY"

# Backoff delay in seconds before each retry.
RETRY_DELAYS = (0.25, 1.0)

_CACHE_TABLE = "refined/model_replies"
_REPLY_SCHEMA = "note_category string, reply string"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChatLabeller:
    """Chat-completions client. The API key is read from the executor's environment."""

    endpoint: str
    model: str
    timeout_seconds: float = 20

    @classmethod
    def from_settings(
        cls, spark: SparkSession, model: str | None = None
    ) -> "ChatLabeller | None":
        endpoint = spark.conf.get(ENDPOINT_SETTING, None)
        return (
            cls(endpoint, model or spark.conf.get(MODEL_SETTING)) if endpoint else None
        )

    def __call__(self, title: str) -> str | None:
        prompt = (
            "The next message is the title of a clinical note. Answer with the single word from "
            f"this list that describes the note best: {' '.join(NOTE_CATEGORIES)}"
        )
        messages = [
            {"role": "system", "content": prompt},
            {"role": "user", "content": title},
        ]
        body = json.dumps(
            {"model": self.model, "messages": messages, "temperature": 0}
        ).encode()
        request = urllib.request.Request(
            self.endpoint, body, {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_VARIABLE):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except (OSError, HTTPException, ValueError, LookupError, TypeError) as error:
            _log.warning("No label from %s: %r", self.endpoint, error)
            return None


def query_model(
    titles: DataFrame,
    labeller: Labeller,
    connections: int,
    pauses: Sequence[float] = RETRY_DELAYS,
) -> DataFrame:
    """Fetch each title's `reply` using at most `connections` concurrent calls. Drop failures."""

    def label_with_retries(title: str) -> str | None:
        for delay in (0, *pauses):
            time.sleep(delay)
            if (reply := labeller(title)) is not None:
                return reply
        return None

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = map(label_with_retries, batch["note_category"].to_pylist())
            yield batch.append_column("reply", pa.array(replies, pa.string()))

    return (
        titles.repartition(connections, "note_category")
        .mapInArrow(label_batches, _REPLY_SCHEMA)
        .dropna()
    )


@dataclass(frozen=True)
class ReplyCache:
    """Lake-backed cache of a model's replies, with one `reply` per `note_category`."""

    lake: Lake
    model: str

    def read(self) -> DataFrame:
        table = self.lake.table(_CACHE_TABLE)
        if not table.exists():
            return empty_dataframe(self.lake.spark, _REPLY_SCHEMA)
        return table.read().filter(F.col("model") == self.model).drop("model")

    def unanswered(self, titles: DataFrame) -> DataFrame:
        return titles.join(self.read(), "note_category", "left_anti")

    def add(self, replies: DataFrame) -> None:
        """Cache replies for titles returned by `unanswered`."""
        self.lake.table(_CACHE_TABLE).put(
            replies.withColumn("model", F.lit(self.model))
        )

    def add_recorded(self, call_log: DataFrame) -> None:
        """Backfill the cache with the latest logged reply per title. Ties use the minimum reply."""
        successful_calls = call_log.filter(F.col("model") == self.model).dropna()
        latest_reply = F.min(F.struct(-utc_to_micros("asked_at"), "reply"))[
            "reply"
        ].alias("reply")
        self.add(
            self.unanswered(
                successful_calls.groupBy(F.expr("title AS note_category")).agg(
                    latest_reply
                )
            )
        )


def label_with_model(
    cache: ReplyCache, notes: DataFrame, labeller: Labeller | None, connections: int = 8
) -> DataFrame:
    """Add `standard_category` and `decided_by`, querying the model only for uncached titles."""
    if labeller:
        uncached_titles = cache.unanswered(
            notes.select("note_category").dropna().distinct()
        )
        cache.add(query_model(uncached_titles, labeller, connections))
    labels = cache.read().selectExpr(
        "note_category", f"lower({trim_whitespace('reply')}) AS label"
    )
    return apply_labels(notes, labels, "model")


def with_standard_category(lake: Lake, notes: DataFrame) -> DataFrame:
    """Add `standard_category` using the model if one is configured, otherwise the keyword rules."""
    if labeller := ChatLabeller.from_settings(lake.spark):
        labelled = label_with_model(ReplyCache(lake, labeller.model), notes, labeller)
        return labelled.drop("decided_by")
    return notes.withColumn("standard_category", categorize_note_title("note_category"))


def note_category_llm(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    labeller: Labeller | None = None,
    model: str | None = None,
) -> DataFrame:
    """Categorize every note with a language model, falling back to the keyword rules.

    The optional `model_replies` table in `data_dir` seeds the cache. `model` defaults to the one
    in the session config, then to the most recently called model in that table.
    """
    call_log = read_table(spark, data_dir, "model_replies", optional=True)
    model = model or spark.conf.get(MODEL_SETTING, None)
    if labeller and not model:
        raise ValueError(
            "Name the model that the labeller asks, so that replies are kept apart"
        )
    model = (
        model or call_log.selectExpr("max(STRUCT(asked_at, model)).model").first()[0]
    )
    cache = ReplyCache(Lake.at(spark, lake_dir), model or "")
    cache.add_recorded(call_log)
    notes = read_titles(spark, data_dir)
    if labeller := labeller or ChatLabeller.from_settings(spark, model):
        notes = materialize(notes)
    return label_with_model(cache, notes, labeller)


JOBS = (note_category_llm,)
