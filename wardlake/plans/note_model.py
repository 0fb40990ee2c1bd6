"""Classify note titles into standard categories with a model trained on manually labelled notes.

The model is naive Bayes over hashed character n-grams, which are robust to typos. It is fitted in
one pass from integer counts, so it is deterministic regardless of partitioning, and its size is
fixed. Training and inference run on distinct titles rather than on individual notes.
"""

import datetime
import uuid

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import NOTES
from wardlake.functions.clinical import NOTE_CATEGORIES, OTHER
from wardlake.functions.dates import date_literal
from wardlake.operators.joins import join_lookup
from wardlake.sources.records import read_deduplicated
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize

# Labelled notes delivered on or after this date are held out as the test set.
DEFAULT_TEST_FROM = datetime.date(2025, 11, 1)

NGRAM_SIZES = (4, 7)
NUM_FEATURES = 2**16
SMOOTHING = 0.05


def with_split(
    notes: DataFrame, test_from: datetime.date = DEFAULT_TEST_FROM
) -> DataFrame:
    """Add `split`: `train` or `test` by ingest date, or `unlabelled` without a standard label."""
    split_by_date = F.when(
        notes["ingest_date"] < date_literal(test_from), "train"
    ).otherwise("test")
    is_labelled = notes["expected_category"].isin(*NOTE_CATEGORIES)
    return notes.withColumn(
        "split", F.when(is_labelled, split_by_date).otherwise("unlabelled")
    )


def _with_features(titles: DataFrame) -> DataFrame:
    padded = F.concat(F.lit(" "), "note_category", F.lit(" "))
    ngrams = (
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))"))
        for size in NGRAM_SIZES
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(titles.withColumn("grams", F.concat(*ngrams)))


def train_classifier(lake: Lake, labelled_notes: DataFrame) -> None:
    """Train on notes with a standard `expected_category`, and register the model as current.

    The table `models/note_category` lists the classes, and its commit records the model's folder.
    """
    examples = materialize(
        labelled_notes.filter("note_category IS NOT NULL")
        .groupBy("note_category", "expected_category")
        .agg(F.expr("DOUBLE(count(*)) AS notes"))
    )
    class_counts = examples.groupBy("expected_category").agg(
        F.expr("BIGINT(sum(notes)) AS notes")
    )
    classes = sorted(
        row["expected_category"] for row in class_counts.take(len(NOTE_CATEGORIES))
    )
    registry = lake.table("models/note_category")
    folder = None
    if classes:
        label = F.array_position(F.lit(classes), examples["expected_category"]) - 1
        estimator = NaiveBayes(smoothing=SMOOTHING, weightCol="notes")
        folder = f"model-{uuid.uuid4().hex}"
        model = estimator.fit(_with_features(examples.withColumn("label", label)))
        model.save(f"{registry.path}/{folder}")
    registry.replace(class_counts, folder=folder, classes=classes)


def classify(lake: Lake, notes: DataFrame) -> DataFrame:
    """Add `predicted_category` using the current model, or `other` if there is no title or model."""
    registry = lake.table("models/note_category")
    model_metadata = registry.commit().notes
    if not model_metadata.get("folder"):
        return notes.withColumn("predicted_category", F.lit(OTHER))
    model = NaiveBayesModel.load(f"{registry.path}/{model_metadata['folder']}")
    titles = notes.select("note_category").dropna().distinct()
    category = F.get(F.lit(model_metadata["classes"]), F.expr("INT(prediction)"))
    predictions = model.transform(_with_features(titles)).select(
        "note_category", category.alias("predicted_category")
    )
    return join_lookup(notes, predictions, ["note_category"]).fillna(
        OTHER, ["predicted_category"]
    )


def note_category_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    test_from: datetime.date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Train and store the model, classify every note, and log the accuracy on held-out notes."""
    lake = Lake.at(spark, lake_dir)
    columns = ("note_id", "note_category", "expected_category", "ingest_date")
    notes = with_split(read_deduplicated(spark, data_dir, NOTES, columns), test_from)
    notes = materialize(notes.drop("ingest_date"))
    train_classifier(lake, notes.filter("split = 'train'"))
    classified = lake.table("consumption/note_predictions").replace(
        classify(lake, notes)
    )
    lake.log("note_model_accuracy").replace(
        classified.filter("split = 'test'").selectExpr(
            "count(*) AS test_rows",
            "avg(INT(predicted_category = expected_category)) AS accuracy",
        )
    )
    return classified


JOBS = (note_category_model,)
