"""Detect licence notices per paragraph, using only built-in Spark functions.

The classifier labels each paragraph with a licence family or as unknown. A prediction is accepted
only if the paragraph also matches most of one of that family's templates. Only in-vocabulary
n-grams are shuffled, not the texts.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.columns import total, text_or_empty
from wardlake.llm.license_model import UNKNOWN, LicenseModel

# A paragraph ends at a blank line, or where a line ends a sentence; wrapped lines stay together.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*"


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_confidence: float = 0.5,
    min_template: float = 0.75,
) -> DataFrame:
    """Return one row per doc_id (including null) with the confirmed notices from all its rows.

    `findings` lists each notice as (confidence, family, paragraph, template_match), with zero-based
    paragraph indices. `licenses` lists their families. `license` and `confidence` come from the
    highest-confidence finding, with ties broken by family name descending. With no findings, as for
    null or empty text, they are "unknown" and null. Other columns are dropped.
    """
    confirmed = classify_paragraphs(docs, model).filter(
        (F.col("confidence") >= min_confidence)
        & (F.col("template_match") >= min_template)
    )
    finding = F.struct("confidence", "family", "paragraph", "template_match").alias(
        "finding"
    )
    findings = confirmed.select("doc_id", finding).unionByName(
        docs.select("doc_id"), True
    )
    findings_by_doc = findings.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("finding"), False).alias("all")
    )
    return findings_by_doc.select(
        "doc_id",
        F.coalesce(F.get("all", 0)["family"], F.lit(UNKNOWN)).alias("license"),
        F.get("all", 0)["confidence"].alias("confidence"),
        F.sort_array(F.array_distinct(F.col("all")["family"])).alias("licenses"),
        F.col("all").alias("findings"),
    )


def classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return doc_id, `paragraph`, the predicted `family`, its `confidence` and `template_match`.

    Paragraphs containing none of the model's n-grams are treated as unknown and omitted.
    """
    spark = docs.sparkSession
    weights = _build_lookup_table(
        spark, model.weights.items(), gram="string", weights="array<double>"
    )
    families = _build_lookup_table(
        spark,
        zip(range(len(model.families)), model.families, model.templates),
        best="int",
        family="string",
        templates="array<array<string>>",
    )
    logits = [
        F.sum(F.col("weights")[i]) + bias for i, bias in enumerate(model.intercepts)
    ]
    scored = (
        _extract_n_gram_features(docs, model)
        .withColumn("gram", F.explode("grams"))
        .join(weights, "gram")
        .groupBy("doc_id", "paragraph", "grams")
        .agg(F.array(*logits).alias("scores"))
    )
    scored = scored.withColumn(
        "top", F.array_max(F.slice("scores", 1, len(model.families)))
    )
    scored = scored.withColumn("best", F.array_position("scores", F.col("top")) - 1)

    def compute_match_ratio(template: Column) -> Column:
        return F.size(F.array_intersect(template, "grams")) / F.size(template)

    other_scores = F.filter("scores", lambda _, index: index != F.col("best"))
    margin = -F.ln(
        total(
            F.transform(other_scores, lambda score: F.exp(score - F.col("top"))),
            "double",
        )
    )
    intercept, slope = model.calibration
    return scored.join(families, "best").select(
        "doc_id",
        "paragraph",
        "family",
        F.round(1 / (1 + F.exp(-intercept - slope * margin)), 6).alias("confidence"),
        F.array_max(F.transform("templates", compute_match_ratio)).alias(
            "template_match"
        ),
    )


def _extract_n_gram_features(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each paragraph's sparse feature vector as the array `grams`, omitting empty ones."""
    paragraphs = F.split(F.lower(text_or_empty()), _PARAGRAPH_BREAK)
    words = F.transform(
        paragraphs, lambda paragraph: F.split(paragraph, r"[^a-z\p{L}\p{N}]+")
    )
    bigrams_sql = "zip_with(words, slice(words, 2, size(words)), (one, next) -> concat(one, ' ', next))"
    features_sql = f"filter(concat(words, {bigrams_sql}), gram -> gram IN ({_to_sql_literals(model.weights)}))"
    return (
        docs.select("doc_id", F.posexplode(words).alias("paragraph", "words"))
        .filter(
            f"exists(words, word -> word IN ({_to_sql_literals(model.telling_words)}))"
        )
        .selectExpr("doc_id", "paragraph", f"array_distinct({features_sql}) AS grams")
        .distinct()
    )


def _to_sql_literals(grams: Iterable[str]) -> str:
    return ", ".join(f"'{gram}'" for gram in grams)


def _build_lookup_table(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    """Build a broadcast lookup table of model data. Its size is bounded by the licence texts."""
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows])
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in columns.items())
    table = F.inline(F.from_json(F.lit(rows_json), f"array<struct<{fields}>>"))
    return F.broadcast(spark.range(0, 1, 1, 1).select(table))
