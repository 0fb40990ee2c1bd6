"""Persist per-line document counts across batches as LSM-style sorted runs of line hashes.

A run is a Parquet table of (line_hash, n_docs), bucketed and sorted by hash, so that joining or
merging runs never shuffles them. Each level holds at most one run. New runs start at level 0, and
two runs on the same level are compacted into one on the next. After n batches there are about
log n runs, and each count has been rewritten about log n times.
"""

import contextlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.storage import filesystem


@dataclass
class _State:
    """Persisted store metadata. `levels` holds each level's run folder, or None if it is empty."""

    min_docs: int
    buckets: int
    batches: list[str] = field(default_factory=list)
    levels: list[str | None] = field(default_factory=list)


class LineCountStore:
    """A single-writer store of line counts, created in or reopened from a folder.

    A batch is committed once its state file exists, so a failed batch can be retried. Compacted
    runs stay on disk for existing readers; the latest state file lists the active runs. A new store
    uses the session's shuffle partition count as its bucket count.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 10):
        self._spark = spark
        self._folder = filesystem.qualify_path(spark, folder)
        (pattern,) = filesystem.escape_glob_paths([self._folder])
        if state_path := filesystem.get_last_glob_match(
            spark, f"{pattern}/state-*.json"
        ):
            self._state = _State(**json.loads(filesystem.read_text(spark, state_path)))
        else:
            self._state = _State(
                min_docs, int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
        if self._state.min_docs != min_docs:
            raise ValueError(
                f"{folder} stops counting at {self._state.min_docs} documents"
            )

    @property
    def filled_levels(self) -> list[int]:
        """The levels that hold a run."""
        return [level for level, run in enumerate(self._state.levels) if run]

    def add(self, batch_id: str, counts: DataFrame) -> None:
        """Add a batch's (line_hash, n_docs) counts. No-op if `batch_id` is already committed.

        Lines that have already reached `min_docs` in a run need no more counting and are skipped.
        """
        old_state = self._state
        if batch_id in old_state.batches:
            return
        counts = counts.repartition(old_state.buckets, "line_hash")
        for run in self._runs():
            common_lines = run.filter(F.col("n_docs") >= old_state.min_docs)
            counts = counts.join(common_lines.hint("merge"), "line_hash", "left_anti")
        levels = self._levels_with(self._write_run(counts))
        new_state = _State(
            old_state.min_docs,
            old_state.buckets,
            [*old_state.batches, batch_id],
            levels,
        )
        state_path = f"{self._folder}/state-{len(new_state.batches):08d}.json"
        filesystem.create_text_file_atomically(
            self._spark, state_path, json.dumps(asdict(new_state))
        )
        self._state = new_state

    def common_among(self, lines: DataFrame) -> DataFrame:
        """Return each distinct `line_hash` in `lines` seen in at least `min_docs` documents."""
        counts = lines.select("line_hash").distinct().withColumn("n_docs", F.lit(0))
        for run in self._runs():
            counts = _merge_counts(counts, run, "left")
        return counts.filter(F.col("n_docs") >= self._state.min_docs).select(
            "line_hash"
        )

    def _levels_with(self, run: str) -> list[str | None]:
        levels = list(self._state.levels)
        for level, existing_run in enumerate(levels):
            if existing_run is None:
                levels[level] = run
                return levels
            run = self._write_run(
                _merge_counts(self._read_run(existing_run), self._read_run(run), "full")
            )
            levels[level] = None
        return [*levels, run]

    def _runs(self) -> list[DataFrame]:
        return [self._read_run(name) for name in self._state.levels if name]

    def _write_run(self, counts: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        with self._as_table(name) as table:
            counts.select("line_hash", "n_docs").write.insertInto(table)
        return name

    def _read_run(self, name: str) -> DataFrame:
        with self._as_table(name) as table:
            return self._spark.table(table)

    @contextlib.contextmanager
    def _as_table(self, name: str) -> Iterator[str]:
        """Temporarily register a run as an external table, since bucketing requires the catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table} (line_hash binary, n_docs bigint) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._state.buckets} BUCKETS "
            "LOCATION {location}",
            location=f"{self._folder}/{name}",
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def _merge_counts(counts: DataFrame, run: DataFrame, how: str) -> DataFrame:
    joined = counts.join(
        run.withColumnRenamed("n_docs", "in_run").hint("merge"), "line_hash", how
    )
    return joined.selectExpr(
        "line_hash", "zeroifnull(n_docs) + zeroifnull(in_run) AS n_docs"
    )
