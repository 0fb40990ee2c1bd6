"""Detect personal data (PII): email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level BiLSTM-CRF also scans the full text and
adds what they miss, such as national phone numbers, obfuscated addresses and mistyped cards. It
processes overlapping windows, thousands at a time. Each position takes its scores from the window
with the most surrounding context, and one Viterbi pass over the whole text reconciles the windows.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.chunks import Texts, sizes_to_bounds, map_texts, ranges
from wardlake.llm.columns import let, merge_spans, text_or_empty
from wardlake.llm.personal_examples import EXAMPLE_CHARS
from wardlake.llm.personal_patterns import (
    KINDS,
    Span,
    extract_digits,
    find_pattern_spans,
)
from wardlake.llm.sequence_tagger import OUTSIDE_TAG, Tagger

WINDOW_CORE = 256
WINDOW_MARGIN = 24

_WINDOWS_PER_BATCH = 384
_CHUNK_BYTES = 1 << 19
_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, learned: boolean>>"
)

# The tagger's vocabulary: each entry lists the characters that map to one symbol. Two extra symbols
# cover the remaining ASCII characters and all non-ASCII characters. Symbol 0 is also the padding.
_SYMBOLS = [
    string.whitespace,
    string.digits,
    *(letter + letter.upper() for letter in string.ascii_lowercase),
    *"@.,:/+-_()[]",
]
_CODE_POINT_TO_SYMBOL = np.array(
    [
        next(
            (i for i, chars in enumerate(_SYMBOLS) if chr(code) in chars), len(_SYMBOLS)
        )
        for code in range(128)
    ]
    + [len(_SYMBOLS) + 1],
    np.uint8,
)

# A predicted span needs a valid digit count or, for emails, an at sign between word characters.
_DIGIT_COUNTS_BY_KIND = {
    "ip": range(4, 13),
    "card": range(13, 20),
    "phone": range(9, 16),
}
_EMAIL_HINT = re.compile(r"\w ?(@|[(\[]at[)\]]) ?\w", re.IGNORECASE)


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], steps: int = 400
) -> Tagger:
    """Train a tagger on a bounded labelled sample, e.g. from `generate_synthetic_examples`."""
    symbols, offsets = _encode_and_pad([text for text, _ in examples], EXAMPLE_CHARS, 0)
    tags = np.full(len(symbols), OUTSIDE_TAG)
    for offset, (_, spans) in zip(offsets, examples):
        for kind, start, end in spans:
            # BIO encoding: each kind has an odd begin tag, followed by an even inside tag.
            tags[offset + start : offset + end] = 2 * KINDS.index(kind) + 2
            tags[offset + start] -= 1
    tagger = Tagger.untrained(len(_SYMBOLS) + 2, 2 * len(KINDS) + 1)
    tagger.fit(
        symbols.reshape(-1, EXAMPLE_CHARS).T, tags.reshape(-1, EXAMPLE_CHARS).T, steps
    )
    return tagger


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `spans`, as (kind, start, end, learned) in code points, ordered by `KINDS` and start.

    All pattern matches are kept; a predicted span is added unless it overlaps one of them. Null
    and empty texts have no spans. Requires no shuffle.
    """

    def build_detector() -> Callable[[Texts], pa.Array]:
        fields = {"kind": "string", "start": "int64", "end": "int64", "learned": "bool"}
        return lambda chunk: pa.array(
            _find_all_spans(tagger, chunk), pa.list_(pa.struct(fields))
        )

    return docs.withColumn(
        "spans", map_texts(build_detector, _SPANS_TYPE, _CHUNK_BYTES)
    )


def redact_text(placeholder: str = "[removed]") -> Column:
    """Return `text` with the spans from `find_personal_data` replaced by `placeholder`."""

    def extract_unredacted_segments(spans: Column) -> Column:
        return F.zip_with(
            F.array_prepend(spans["end"], F.lit(0).cast("bigint")),
            F.array_append(spans["start"], F.length(text_or_empty()).cast("bigint")),
            lambda start, end: F.substring(text_or_empty(), start + 1, end - start),
        )

    return F.array_join(
        let(merge_spans(F.col("spans")), extract_unredacted_segments), placeholder
    )


def predict_spans(tagger: Tagger, texts: Sequence[str]) -> list[list[Span]]:
    """Predict the spans in each text using only the tagger."""
    scores, offsets = _score_texts(tagger, texts)
    tags = tagger.decode(scores, offsets)
    tagged_idx = np.flatnonzero(tags != OUTSIDE_TAG)
    text_idx = np.searchsorted(offsets, tagged_idx, "right") - 1
    kinds = (tags[tagged_idx] - 1) // 2
    is_boundary = np.ones(len(tagged_idx) + 1, bool)
    continues_span = (
        (np.diff(tagged_idx) == 1) & (np.diff(text_idx) == 0) & (np.diff(kinds) == 0)
    )
    is_boundary[1:-1] = ~continues_span | (tags[tagged_idx[1:]] % 2 == 1)

    spans_by_text: list[list[Span]] = [[] for _ in texts]
    positions = (tagged_idx - offsets[text_idx]).tolist()
    for first, last in zip(
        np.flatnonzero(is_boundary[:-1]), np.flatnonzero(is_boundary[1:])
    ):
        span = Span(KINDS[kinds[first]], positions[first], positions[last] + 1)
        if _is_plausible(span, texts[text_idx[first]]):
            spans_by_text[text_idx[first]].append(span)
    return spans_by_text


def _find_all_spans(tagger: Tagger, chunk: Texts) -> Iterator[list[tuple]]:
    texts = [text.decode(errors="replace") for text in chunk]
    for text, predicted in zip(texts, predict_spans(tagger, texts)):
        pattern_spans = find_pattern_spans(text)
        covered = np.zeros(len(text), bool)
        for span in pattern_spans:
            covered[span.start : span.end] = True
        learned = (
            (*span, True)
            for span in predicted
            if not covered[span.start : span.end].any()
        )
        spans = chain(((*span, False) for span in pattern_spans), learned)
        yield sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _encode_and_pad(
    texts: Sequence[str], core: int, margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return encoded texts, padded to multiples of `core` between margins, and their offsets."""
    lengths = np.array([len(text) for text in texts], np.int64)
    bounds = margin + sizes_to_bounds(lengths + -lengths % core + margin)
    symbols = np.zeros(bounds[-1], np.uint8)
    for start, text in zip(bounds, texts):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        symbols[start : start + len(text)] = _CODE_POINT_TO_SYMBOL.take(
            code_points, mode="clip"
        )
    return symbols, bounds[:-1]


def _score_texts(tagger: Tagger, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated (tag, position) emission scores and each text's start offset."""
    symbols, text_offsets = _encode_and_pad(texts, WINDOW_CORE, WINDOW_MARGIN)
    lengths = np.array([len(text) for text in texts], np.int64)
    window_counts = -(-lengths // WINDOW_CORE)
    core_offsets = WINDOW_CORE * ranges(0 * window_counts, window_counts)
    starts = np.repeat(text_offsets, window_counts) + core_offsets - WINDOW_MARGIN
    core_lengths = np.minimum(
        np.repeat(lengths, window_counts) - core_offsets, WINDOW_CORE
    )
    core_bounds = sizes_to_bounds(core_lengths)

    scores = np.empty((len(tagger.transitions), core_bounds[-1]), np.float32)
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, min(batch_start + _WINDOWS_PER_BATCH, len(starts)))
        windows = sliding_window_view(symbols, WINDOW_CORE + 2 * WINDOW_MARGIN)[
            starts[batch]
        ]
        emissions = tagger.emissions(windows.T)[WINDOW_MARGIN:-WINDOW_MARGIN]
        valid = np.arange(WINDOW_CORE) < core_lengths[batch, None]
        for tag, row in enumerate(scores):
            row[core_bounds[batch.start] : core_bounds[batch.stop]] = emissions[
                :, tag
            ].T[valid]
    return scores, sizes_to_bounds(lengths)[:-1]


def _is_plausible(span: Span, text: str) -> bool:
    """Check that a span's content fits its kind and that a number is not part of a longer word."""
    value = text[span.start : span.end]
    if span.kind == "email":
        return bool(_EMAIL_HINT.search(value))
    adjacent_chars = (
        text[max(0, span.start - 1) : span.start] + text[span.end : span.end + 1]
    )
    if any(map(str.isalnum, adjacent_chars)) or any(map(str.isalpha, value)):
        return False
    has_valid_format = span.kind != "ip" or value.count(".") == 3
    return (
        has_valid_format
        and len(extract_digits(value)) in _DIGIT_COUNTS_BY_KIND[span.kind]
    )
