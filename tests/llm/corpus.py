"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_rows, get_fixture_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two words",
    " \t padded \x0b text \x0c with\r\nevery  kind of space \r\n",
    "no break spaces   　x \u0085y \x1c z\x1f   w",
    "ÉCOLE École İstanbul ΟΔΟΣ Straße é ́x",
    "日本語の文章です。 😀😀 𝔘𝔫𝔦𝔠𝔬𝔡𝔢",
    "zero\x00byte \x00\x00 it's they'RE 12345 <|endoftext|> ▁ <unk>",
    "a" * 3000,
    "ha " * 2000,
]


def prose(seed: int, words: int) -> str:
    """Generate a deterministic sequence of random pseudo-words that varies by seed."""
    rng = random.Random(seed)
    syllables = "ba ne ki lo su tra ven mor dil qua".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    doc_ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. `doc_ids` defaults to 0, 1, 2, ..."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(
            range(len(texts)) if doc_ids is None else doc_ids, pa.int64()
        ),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by doc_id, asserting that doc_id is unique."""
    rows = collect_rows(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def supplied(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_fixture_dir(scale)}/{table}.parquet").to_pylist()


def load_fixture_texts(scale: str = "sf0.01") -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in supplied("documents", scale)}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InPandas", "InArrow"))
