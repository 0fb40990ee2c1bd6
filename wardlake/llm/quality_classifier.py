"""Compression-based quality classifier: score a text by which class dictionary compresses it best.

One zstandard dictionary is trained on text labelled good and one on text labelled bad. Each text is
compressed with both, segment by segment, so the dictionaries have the same effect at its end as at
its start. The difference in compressed size per input byte is calibrated into a probability.
"""

import zlib
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.chunks import Texts, map_texts
from wardlake.llm.columns import bounded_sample, text_or_empty
from wardlake.llm.fitting import calibrate

DICTIONARY_BYTES = 256 << 10
SEGMENT_BYTES = 1024
EXAMPLE_CHARS = 4096

_COMPRESSION_LEVEL = 3
_FOLDS = 5

# Smoothing term added to the text length, since a few bytes saved on a short text is weak evidence.
_PRIOR_BYTES = 100


@dataclass(frozen=True)
class Dictionaries:
    """Compression dictionaries for the bad and good classes."""

    bad: bytes
    good: bytes

    @classmethod
    def of(cls, texts: list[bytes], is_good: np.ndarray) -> "Dictionaries":
        """Train both dictionaries, dropping lines shared across texts, which would fill them up."""
        doc_freq = Counter(
            line for text in set(texts) for line in set(text.splitlines())
        )
        texts = [
            b"\n".join(x for x in text.splitlines() if doc_freq[x] == 1)
            for text in texts
        ]
        return cls(
            _train_dictionary(compress(texts, ~is_good)),
            _train_dictionary(compress(texts, is_good)),
        )

    def measure(self) -> Callable[[Iterable[bytes]], np.ndarray]:
        """Return an extractor of per-text features: percent saved by `good` and prior weight."""
        compress_bad, compress_good = (
            _build_compressor(dictionary).compress
            for dictionary in (self.bad, self.good)
        )

        def extract_features(text: bytes) -> tuple[float, float]:
            segments = (
                text[i : i + SEGMENT_BYTES] for i in range(0, len(text), SEGMENT_BYTES)
            )
            bytes_saved = sum(
                len(compress_bad(seg)) - len(compress_good(seg)) for seg in segments
            )
            smoothed_size = len(text) + _PRIOR_BYTES
            return 100 * bytes_saved / smoothed_size, _PRIOR_BYTES / smoothed_size

        return lambda texts: np.array(
            [extract_features(text) for text in texts]
        ).reshape(-1, 2)


@dataclass(frozen=True)
class QualityModel:
    """Class dictionaries, with the intercept and slopes that map their features to log-odds."""

    dictionaries: Dictionaries
    calibration: list[float]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 2000
) -> QualityModel:
    """Fit a model to the documents that `labels` (doc_id, quality) mark as good (1) or bad (0).

    Samples at most `examples_per_class` documents per class by hash, using up to `EXAMPLE_CHARS`
    from the middle of each. Other labels are ignored; with no valid labels, every score is 0.5.
    """
    labelled = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = Counter(dict(labelled.groupBy("quality").count().collect()))
    bad_sample, good_sample = (
        bounded_sample(
            labelled.filter(f"quality = {q}"), "doc_id", counts[q], examples_per_class
        )
        for q in (0, 1)
    )
    examples = _sample_examples(
        docs, bad_sample.unionByName(good_sample), 2 * examples_per_class
    )
    texts = [text.encode() for text, _ in examples]
    is_good = np.array([quality == 1 for _, quality in examples], bool)

    # Sampling balances the classes, so reweight to restore the original class distribution.
    weights = np.array([counts[q] / (is_good == q).sum() for _, q in examples])
    weights *= len(weights) / max(1, weights.sum())
    calibration = calibrate(_out_of_fold_evidence(texts, is_good), is_good, weights)
    return QualityModel(Dictionaries.of(texts, is_good), calibration)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the probability that a text is good, and `predicted`, 1 if score >= threshold.

    The score depends only on the text. Null and empty texts score like a very short text that
    neither dictionary favours. Requires no shuffle.
    """
    intercept, *slopes = model.calibration

    def build_scorer() -> Callable[[Texts], pa.Array]:
        featurize = model.dictionaries.measure()
        return lambda texts: pa.array(
            0.5 + np.tanh((intercept + featurize(texts) @ slopes) / 2) / 2
        )

    scored = docs.withColumn("score", map_texts(build_scorer, "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> list[tuple[str, int]]:
    start = F.greatest(
        F.floor((F.length(text_or_empty()) - EXAMPLE_CHARS) / 2), F.lit(1)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(labels), "doc_id")
        .withColumn("text", F.substring(text_or_empty(), start, EXAMPLE_CHARS))
        .orderBy(F.xxhash64("doc_id"), "text", "quality")
        .limit(max_rows)
        .select("text", "quality")
        .collect()
    )


def _out_of_fold_evidence(texts: list[bytes], is_good: np.ndarray) -> np.ndarray:
    """Compute out-of-fold features, keeping duplicate texts in the same fold to avoid leakage."""
    folds = np.array([zlib.crc32(text) % _FOLDS for text in texts])
    features = np.empty((len(texts), 2))
    for held_out in (folds == fold for fold in range(_FOLDS)):
        dictionaries = Dictionaries.of(
            list(compress(texts, ~held_out)), is_good[~held_out]
        )
        features[held_out] = dictionaries.measure()(compress(texts, held_out))
    return features


def _train_dictionary(texts: Iterable[bytes]) -> bytes:
    unique_texts = [text for text in dict.fromkeys(texts) if text]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, unique_texts, k=200, d=8, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"\n".join(unique_texts)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
    )
