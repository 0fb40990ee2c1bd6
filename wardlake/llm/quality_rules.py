"""Reject texts that resemble none of the corpus languages, using only built-in Spark functions.

A text's character-class and common-word histograms are compared with those of each language using
Jensen-Shannon distance, which ranges from 0 to 1. Histograms with few observations are noisy, so
the limits are relaxed for short texts and skipped for the shortest.
"""

import math
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.columns import (
    WHITE_SPACE,
    let,
    total,
    text_or_empty,
    with_struct_fields,
)
from wardlake.storage.scratch import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"

_COUNTERS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Character classes: whitespace, lowercase or uncased letters and digits, uppercase, punctuation and
# other. Digits count as letters because prose may contain long numbers; a purely numeric text is
# caught by its lack of common words.
_PLAIN_CHARS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}\p{N}"
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r".,;:?'\"()\p{Pd}\p{Pi}\p{Pf}、。，")


@dataclass(frozen=True)
class LanguageReference:
    """Typical relative frequencies of a language's character classes and most common words."""

    language: str | None
    class_shares: list[float]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class DistanceLimit:
    """A limit of sqrt(distance^2 + slack / length), enforced from `min_length` observations."""

    distance: float
    slack: float
    min_length: int

    def allows(self, distance: Column, length: Column) -> Column:
        """Check whether a distance measured on `length` observations is acceptable."""
        within_limit = distance**2 * length <= self.distance**2 * length + self.slack
        return (length < self.min_length) | within_limit


CHARACTER_LIMIT = DistanceLimit(distance=0.15, slack=5, min_length=100)
WORD_LIMIT = DistanceLimit(distance=0.25, slack=5, min_length=40)


def evaluate_corpus_quality(
    docs: DataFrame, common_words: int = 20, min_docs: int = 5, max_languages: int = 200
) -> tuple[DataFrame, list[LanguageReference]]:
    """Build a reference per `lang` from all its documents and evaluate every document against them.

    Returns doc_id and lang with the results of `apply_quality_rules`, plus the references for reuse
    on new documents. Class frequencies are medians, which are robust to outliers, over at least
    `min_docs` documents that meet the minimum length. Only the `max_languages` largest languages
    get their own reference, which bounds the data sent to tasks. All other documents, including
    those with a null `lang`, are pooled into one unnamed reference.
    """
    texts = docs.select("doc_id", F.col("lang").cast("string"), "text")
    lang_counts = (
        texts.groupBy("lang").count().dropna().orderBy(F.desc("count"), "lang")
    )
    top_langs = [row.lang for row in lang_counts.limit(max_languages).collect()]
    language = F.when(F.col("lang").isin(top_langs), F.col("lang"))
    word_freqs = _top_word_frequencies(
        texts.withColumn("lang", language), [*top_langs, None], common_words
    )
    profiles = materialize(
        texts.select(
            "doc_id", "lang", _build_text_profile(word_freqs.values()).alias("found")
        )
    )

    # Rounding caps the exact median's buffer at 1,001 distinct values per language.
    class_freqs = (
        F.round(F.col("found.classes")[i], 3) for i in range(len(_MARKED_CLASSES) + 3)
    )
    lang_stats = (
        profiles.withColumn("lang", language)
        .filter(F.col("found.length") >= CHARACTER_LIMIT.min_length)
        .groupBy("lang")
        .agg(F.count("*").alias("docs"), F.array(*map(F.median, class_freqs)))
        .filter(F.col("docs") >= min_docs)
    )
    references = [
        LanguageReference(
            lang, [freq / (sum(medians) or 1) for freq in medians], word_freqs[lang]
        )
        for lang, _, medians in lang_stats.collect()
    ]
    result = _evaluate_profile(F.col("found"), references, CHARACTER_LIMIT, WORD_LIMIT)
    return with_struct_fields(profiles, result).drop("found"), references


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    character_limit: DistanceLimit = CHARACTER_LIMIT,
    word_limit: DistanceLimit = WORD_LIMIT,
) -> DataFrame:
    """Compute quality metrics and a `kept` flag for each text. Requires no shuffle.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines equal to an earlier
    one) and `n_repeat_words` (words covered by repeated 8-grams). `base_failed` flags texts that
    are too short (including null and empty ones) or too repetitive. Any other text is kept if both
    its distances to some language are within their limits, or if there are no references. The best
    match is reported in `nearest_language`, `character_distance` and `word_distance`.
    """
    profile = _build_text_profile(reference.word_shares for reference in references)
    result = let(
        profile, lambda p: _evaluate_profile(p, references, character_limit, word_limit)
    )
    return with_struct_fields(docs, result)


def _build_text_profile(word_lists: Iterable[Iterable[str]]) -> Column:
    """Build a struct of text metrics: `_COUNTERS`, `length` and the class and word histograms."""
    vocabulary = sorted(set().union(*word_lists))

    def compute_metrics(
        words: Column, special_chars: Column, lengths: Column
    ) -> Column:
        length, word_chars = lengths[0], lengths[1]
        marked_counts = [
            _count_characters(chars, special_chars) for chars in _MARKED_CLASSES
        ]
        class_counts = F.array(
            length - word_chars, word_chars - F.length(special_chars), *marked_counts
        )
        counters = [
            F.size(words),
            word_chars,
            _count_characters(SYMBOLS, special_chars),
        ]
        counters += [_count_duplicate_lines(), _count_repeated_words(words)]
        return F.struct(
            *(
                count.cast("bigint").alias(name)
                for name, count in zip(_COUNTERS, counters)
            ),
            length.alias("length"),
            _to_distribution(class_counts, F.greatest(length, F.lit(1))).alias(
                "classes"
            ),
            _word_counts(words, vocabulary).alias("counts"),
        )

    def build_profile(parts: Column) -> Column:
        lengths = F.array(
            F.length(text_or_empty()), F.length(F.array_join(parts["words"], ""))
        )
        return let(
            lengths, lambda arr: compute_metrics(parts["words"], parts["unusual"], arr)
        )

    parts = F.struct(
        _words().alias("words"), _extract_special_characters().alias("unusual")
    )
    return let(parts, build_profile)


def _evaluate_profile(
    profile: Column,
    references: Sequence[LanguageReference],
    character_limit: DistanceLimit,
    word_limit: DistanceLimit,
) -> Column:
    n_words = profile["n_words"]
    n_repeat_words = profile["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return let(
        _find_closest_language(profile, references, character_limit, word_limit),
        lambda best_match: F.struct(
            *(profile[name].alias(name) for name in _COUNTERS),
            base_failed.alias("base_failed"),
            (~base_failed & ~F.coalesce(best_match["strays"], F.lit(False))).alias(
                "kept"
            ),
            best_match["language"].alias("nearest_language"),
            best_match["characters"].alias("character_distance"),
            best_match["words"].alias("word_distance"),
        ),
    )


def _words() -> Column:
    # Splitting on a single literal character bypasses the regex engine.
    return F.array_remove(
        F.split(F.regexp_replace(text_or_empty(), "[\t-\r]", " "), " "), ""
    )


def _extract_special_characters() -> Column:
    """Return the text with whitespace and `_PLAIN_CHARS` removed."""
    remaining = F.regexp_replace(
        text_or_empty(), f"[{WHITE_SPACE}{string.ascii_lowercase}]+", ""
    )
    return F.regexp_replace(remaining, f"[{_PLAIN_CHARS}]+", "")


def _count_characters(char_class: str, text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_duplicate_lines() -> Column:
    non_blank_lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    ngrams = F.transform(
        starts, lambda i: F.concat_ws(" ", F.slice(words, i, REPEAT_WINDOW))
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == before) | (ngram["words"] == after)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return F.least(
                F.get(duplicate_starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            )

        return total(F.transform(duplicate_starts, count_non_overlapping))

    indexed_ngrams = F.transform(
        ngrams, lambda w, i: F.struct(w.alias("words"), i.alias("start"))
    )
    covered = let(
        let(F.sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(
        (F.size(words) > REPEAT_WINDOW) & _has_duplicate_window_hash(words), covered
    ).otherwise(0)


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check for duplicate window hashes, so n-grams are only built and compared when needed."""

    def double_window(hashes: Column, width: int) -> Column:
        def get_halves(arr: Column) -> list[Column]:
            return [
                F.slice(arr, start, F.size(arr) - width) for start in (1, width + 1)
            ]

        return let(
            hashes,
            lambda arr: F.zip_with(*get_halves(arr), lambda a, b: F.xxhash64(a, b)),
        )

    hashes = words
    for step in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = double_window(hashes, 1 << step)
    return let(hashes, lambda arr: F.size(F.array_distinct(arr)) < F.size(arr))


def _to_distribution(counts: Column, size: Column) -> Column:
    return let(
        counts.cast("array<bigint>"),
        lambda arr: F.transform(
            F.array_append(arr, size - total(arr)), lambda n: n / size
        ),
    )


def _top_word_frequencies(
    texts: DataFrame, languages: list[str | None], top_n: int
) -> dict:
    """Return, per language, the relative frequencies of the `top_n` words that contain a letter."""
    # A null sentinel word carries each document's total word count, so it always ranks first.
    word_counts = (
        texts.select("lang", _words().alias("words"))
        .selectExpr(
            "lang", "size(words) AS size", "array_append(words, STRING(NULL)) AS words"
        )
        .selectExpr("lang", "size", "explode_outer(words) AS word")
        .groupBy("lang", "word")
        .agg(F.expr("sum(nvl2(word, 1, size)) AS uses"))
        .filter(F.isnull("word") | F.col("word").rlike(r"\p{L}"))
    )
    # Spark pushes the rank limit down into each task, before shuffling by language.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    top_rows = (
        word_counts.withColumn("rank", rank)
        .filter(F.col("rank") <= top_n + 1)
        .collect()
    )
    totals = {row.lang: row.uses for row in top_rows if row.word is None}
    word_freqs = {language: {} for language in languages}
    for row in sorted((row for row in top_rows if row.word), key=lambda row: row.word):
        word_freqs[row.lang][row.word] = row.uses / totals[row.lang]
    return word_freqs


def _word_counts(words: Column, vocabulary: list[str]) -> Column:
    """Return a map from each vocabulary word present in the text to its count."""

    def run_length_encode(sorted_words: Column) -> Column:
        def get_run_start(word: Column, index: Column) -> Column:
            return F.when(~word.eqNullSafe(F.get(sorted_words, index - 1)), index)

        def build_entries(run_starts: Column) -> Column:
            def build_entry(start: Column, run_idx: Column) -> Column:
                end = F.coalesce(F.get(run_starts, run_idx + 1), F.size(sorted_words))
                return F.struct(sorted_words[start], end - start)

            return F.transform(run_starts, build_entry)

        return F.map_from_entries(
            let(
                F.array_compact(F.transform(sorted_words, get_run_start)), build_entries
            )
        )

    return let(
        F.sort_array(F.filter(words, lambda word: word.isin(vocabulary))),
        run_length_encode,
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def divergence(p: Column, q: Column) -> Column:
        terms = [
            F.when(prob > 0, prob * F.ln(2 * prob / (p + q))).otherwise(0)
            for prob in (p, q)
        ]
        return (terms[0] + terms[1]) / math.log(4)

    return F.sqrt(
        F.greatest(total(F.zip_with(left, right, divergence), "double"), F.lit(0.0))
    )


def _find_closest_language(
    profile: Column,
    references: Sequence[LanguageReference],
    character_limit: DistanceLimit,
    word_limit: DistanceLimit,
) -> Column:
    """Return the closest language within the limits, falling back to the closest overall."""
    if not references:
        fields = "strays: boolean, language: string, characters: double, words: double"
        return F.lit(None).cast(f"struct<{fields}>")

    def compare(reference: Column) -> Column:
        def build_match(distances: Column) -> Column:
            chars_ok = character_limit.allows(distances[0], profile["length"])
            return F.struct(
                (
                    ~(chars_ok & word_limit.allows(distances[1], profile["n_words"]))
                ).alias("strays"),
                (distances[0] + distances[1]).alias("both"),
                reference["name"].alias("language"),
                distances[0].alias("characters"),
                distances[1].alias("words"),
            )

        counts = F.transform(
            reference["words"], lambda w: F.coalesce(profile["counts"][w], F.lit(0))
        )
        word_freqs = _to_distribution(counts, F.greatest(profile["n_words"], F.lit(1)))
        distances = F.array(
            jensen_shannon_distance(profile["classes"], reference["classes"]),
            jensen_shannon_distance(word_freqs, reference["word_shares"]),
        )
        return let(distances, build_match)

    return F.array_min(
        F.transform(F.array(*map(_reference_to_literal, references)), compare)
    )


def _reference_to_literal(reference: LanguageReference) -> Column:
    word_freqs = list(reference.word_shares.values())
    return F.struct(
        F.lit(reference.language).cast("string").alias("name"),
        F.lit(reference.class_shares).alias("classes"),
        F.lit(list(reference.word_shares)).cast("array<string>").alias("words"),
        F.lit([*word_freqs, max(0.0, 1 - sum(word_freqs))]).alias("word_shares"),
    )
