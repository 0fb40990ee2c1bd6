"""Jobs that run each corpus operator on the tables in a directory and report per-document results.

Reports contain counts and digests instead of texts and ids, so two runs over a large corpus can be
compared cheaply. Call the operators directly to get the cleaned texts, spans and files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import byte_bpe
from wardlake.llm.columns import text_or_empty
from wardlake.llm.decontamination import decontaminate
from wardlake.llm.license_model import train_license_model
from wardlake.llm.license_scan import scan_licenses
from wardlake.llm.line_dedup import drop_common_lines
from wardlake.llm.personal_data import find_personal_data, train_tagger
from wardlake.llm.personal_examples import generate_synthetic_examples
from wardlake.llm.personal_patterns import KINDS
from wardlake.llm.quality_classifier import score_quality, train_quality_model
from wardlake.llm.quality_rules import evaluate_corpus_quality
from wardlake.llm.simhash import near_duplicate_groups
from wardlake.llm.suffix_dedup import remove_repeated_passages
from wardlake.llm.token_files import read_token_files, write_token_files
from wardlake.storage.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables: `documents`, `labels` or `benchmark`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the training split; 20% of documents are held out for testing."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license family (or "unknown") and all families in its notices."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents"), train_license_model()
    )
    return scanned_df.select(
        "doc_id",
        "license",
        "confidence",
        F.get("findings", 0)["template_match"].alias("template_match"),
        F.get("findings", 0)["paragraph"].alias("paragraph"),
        _join_with_commas(F.col("licenses")).alias("licenses"),
        _array_size(F.col("findings")).alias("n_notices"),
    )


def packed_token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed ids and report each document's stored offset and checksum."""
    output_dir = create_scratch_folder(spark)
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, END_OF_DOCUMENT
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts and a text digest after dropping lines shared by ten or more documents."""
    deduped_df = drop_common_lines(read_table(spark, data_dir, "documents"))
    text_digest = _sha256(text_or_empty()).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", text_digest)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's pattern matches, plus a list of all spans."""
    docs = read_table(spark, data_dir, "documents")
    pii_df = find_personal_data(docs, train_tagger(generate_synthetic_examples(docs)))
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        return _array_size(
            F.filter(pattern_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return _join_with_commas(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    return pii_df.select(
        "doc_id",
        *map(count_matches, KINDS),
        _sha256(format_spans(pattern_spans)).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def byte_bpe_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level token count and digests of its ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.from_rank_file(
        tokenizer_file(BYTE_RANKS, tokenizer_dir)
    )
    encoded_df = byte_bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        _array_size(F.col("ids")).alias("n_tokens"),
        _sha256(_join_with_commas(F.col("ids"))).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hexadecimal and its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups_df.select("doc_id", fingerprint, "component_id")


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, distance from the corpus languages and filter decision."""
    evaluated_df, _ = evaluate_corpus_quality(read_table(spark, data_dir, "documents"))
    return evaluated_df.drop("lang")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        _sha256(_join_with_commas(F.col("item_ids"))).alias("items_sha256"),
        "contaminated",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest after removing 50-byte substrings found in earlier documents."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size(F.col("spans")).alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, prediction and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, train_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _join_with_commas(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")


def _array_size(values: Column) -> Column:
    return F.size(values).cast("bigint")
