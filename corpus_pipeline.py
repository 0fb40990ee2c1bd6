"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage consumes the output of the previous one, and all but the last preserve their input
columns. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import byte_bpe
from wardlake.llm.columns import text_bytes
from wardlake.llm.decontamination import decontaminate
from wardlake.llm.line_dedup import drop_common_lines
from wardlake.llm.quality_classifier import score_quality, train_quality_model
from wardlake.llm.queries import BYTE_RANKS, read_table, tokenizer_file, training_labels
from wardlake.llm.simhash import drop_near_duplicates
from wardlake.storage.scratch import materialize

# Struct that carries the input columns through a stage so operator output cannot overwrite them.
_PASSTHROUGH_COLUMN = "_other_columns"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier. Keep all if there are no labels."""
    model = train_quality_model(docs, training_labels(spark, sf_dir))
    return _unpack_columns(
        score_quality(_pack_columns(docs), model).filter("predicted = 1")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update `n_chars`.

    A document whose lines are all removed is kept with empty text.
    """
    cleaned_df = drop_common_lines(_pack_columns(docs))
    if "n_chars" in docs.columns:
        passthrough = F.col(_PASSTHROUGH_COLUMN)
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated = F.when(
            F.col("n_dropped") > 0, passthrough.withField("n_chars", length)
        )
        cleaned_df = cleaned_df.withColumn(
            _PASSTHROUGH_COLUMN, updated.otherwise(passthrough)
        )
    return _unpack_columns(cleaned_df)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, as the remaining text may leak its answer."""
    flagged_df = decontaminate(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter("NOT contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE. Return `doc_id`, `ids`, `n_tokens` and a round-trip flag."""
    vocabulary = byte_bpe.Vocabulary.from_rank_file(tokenizer_file(BYTE_RANKS))
    return byte_bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == text_bytes()).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "text",
        F.struct("*").withField("text", F.lit("")).alias(_PASSTHROUGH_COLUMN),
    )


def _unpack_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col(_PASSTHROUGH_COLUMN).withField("text", F.col("text")).alias("row")
    ).select("row.*")
