"""Remove boilerplate lines shared by many documents, using only built-in Spark functions.

Texts are split on line feeds. Lines are trimmed, lower-cased (A-Z only) and compared by 128-bit
hash. Blank lines are always kept. Rows with the same doc_id, including null, count as one document.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.columns import WHITE_SPACE, let, temp_column_name, text_or_empty
from wardlake.llm.line_runs import LineCountStore
from wardlake.operators.joins import semi_join
from wardlake.storage.scratch import materialize, create_scratch_folder


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 3
) -> DataFrame:
    """Remove lines that occur in at least `min_docs` documents from `text`.

    Adds `n_lines` (before removal) and `n_dropped`. Texts with no dropped lines, including nulls,
    are unchanged. Lines are counted in `batches` batches in a new store to bound each shuffle.
    Filtering uses the final counts, so the result does not depend on the number of batches.
    """
    spark = docs.sparkSession
    store = LineCountStore(spark, create_scratch_folder(spark), min_docs)
    batched_lines = _hash_lines(docs).withColumn(
        "batch", F.pmod(F.xxhash64("doc_id"), batches)
    )
    lines = materialize(batched_lines, partition_by=["batch"])
    for batch_id in range(batches):
        store.add(
            str(batch_id),
            _count_docs_per_line(lines.filter(F.col("batch") == batch_id)),
        )
    return _remove_lines(docs, semi_join(lines, store.common_among(lines)))


def drop_common_lines_incremental(
    docs: DataFrame, store: LineCountStore, batch_id: str
) -> DataFrame:
    """Add a batch's line counts to `store` and drop common lines from that batch only."""
    lines = materialize(_hash_lines(docs))
    store.add(batch_id, _count_docs_per_line(lines))
    return _remove_lines(docs, semi_join(lines, store.common_among(lines)))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _row_key() -> Column:
    """Build a join key from doc_id and a text hash, since doc_id may be duplicated or null."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", "text", _row_key().alias("row")).select(
        "doc_id", "row", F.posexplode(_split_lines()).alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        "line != ''"
    )
    # `lower` is much faster than `translate`, but it also lower-cases non-ASCII characters.
    key = F.when(F.length("line") == F.octet_length("line"), F.lower("line")).otherwise(
        F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return stripped.select(
        "doc_id", "row", "position", F.unhex(F.md5(key)).alias("line_hash")
    )


def _count_docs_per_line(lines: DataFrame) -> DataFrame:
    line_doc_pairs = lines.select("line_hash", "doc_id").distinct()
    return line_doc_pairs.groupBy("line_hash").agg(F.count("*").alias("n_docs"))


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    key_col = temp_column_name()
    positions_col = temp_column_name()
    positions_by_row = lines_to_drop.groupBy(F.col("row").alias(key_col)).agg(
        F.sort_array(F.collect_set("position")).alias(positions_col)
    )
    joined = docs.withColumn(key_col, _row_key()).join(
        positions_by_row, key_col, "left"
    )
    drop_positions = F.col(positions_col)

    def rebuild_text(lines: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(drop_positions, -1),
            F.array_append(drop_positions, F.size(lines)),
            lambda prev_pos, next_pos: F.slice(
                lines, prev_pos + 2, next_pos - prev_pos - 1
            ),
        )
        return F.array_join(F.flatten(segments), "\n")

    output_columns = {
        "n_lines": F.size(_split_lines()).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(drop_positions), F.lit(0)).cast("bigint"),
        "text": F.when(drop_positions.isNull(), F.col("text")).otherwise(
            let(_split_lines(), rebuild_text)
        ),
    }
    return joined.withColumns(output_columns).drop(key_col, positions_col)
