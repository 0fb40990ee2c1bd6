"""Train the licence classifier: logistic regression on binary unigram and bigram features."""

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wardlake.llm import license_texts as texts
from wardlake.llm.fitting import Adam, calibrate, softmax

UNKNOWN = "unknown"

# Stop words and numbers carry no signal alone, so a feature needs at least one other word.
_STOP_WORDS = frozenset(
    "a an and any are as at be by can for if in is it may no not of on or that the this to was "
    "with you".split()
)
_TRAINING_STEPS = 120
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class LicenseModel:
    """Per-n-gram weights for each of the `families`, followed by the unknown class.

    `calibration` maps the top family's margin over all other classes to the log-odds that the
    prediction is correct. `templates` holds the bigrams of each name and clause, per family.
    """

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    calibration: list[float]
    templates: list[list[list[str]]]

    @property
    def telling_words(self) -> list[str]:
        """The model's unigrams. A paragraph containing none of them has no features."""
        return [gram for gram in self.weights if " " not in gram]


def n_grams(text: str) -> set[str]:
    """Return a text's lower-cased content words and the bigrams containing at least one."""
    words = re.findall(r"[^\W_]+", text.lower())
    unigrams = {
        word for word in words if word not in _STOP_WORDS and not word.isdigit()
    }
    return unigrams | {
        " ".join(pair) for pair in pairwise(words) if unigrams.intersection(pair)
    }


def generate_synthetic_paragraphs(
    per_family: int = 80, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield labelled paragraphs: licence text with words dropped and added, and hard negatives."""
    rng = random.Random(seed)
    templates = [
        template for family in texts.LICENSE_NAMES for template in _templates(family)
    ]
    words = (
        " ".join([*templates, *texts.NON_LICENSE_SENTENCES]).replace("-", " ").split()
    )

    def sample_notice(names: list[str]) -> str:
        return rng.choice(texts.NOTICE_TEMPLATES).format(rng.choice(names))

    def drop_random_words(clause: str) -> str:
        return " ".join(
            word for word in clause.split() if len(clause) < 40 or rng.random() > 0.1
        )

    def add_noise_prefix(paragraph: str) -> str:
        prefixes = [
            "",
            "",
            rng.choice(texts.NON_LICENSE_SENTENCES),
            " ".join(rng.sample(words, 4)),
        ]
        return f"{rng.choice(prefixes)} {paragraph}"

    for family, names in texts.LICENSE_NAMES.items():
        for i in range(per_family):
            clauses = texts.CLAUSES.get(family) if i % 5 < 2 else None
            paragraph = (
                drop_random_words(rng.choice(clauses))
                if clauses
                else sample_notice(names)
            )
            # Open licences often follow an "All rights reserved" header and override it.
            header = (
                "Copyright the authors. All rights reserved. " if i % 7 == 0 else ""
            )
            yield add_noise_prefix(header + paragraph), family
    for _ in range(2 * per_family):
        yield add_noise_prefix(sample_notice(texts.OTHER_LICENSE_NAMES)), UNKNOWN
        yield add_noise_prefix(" ".join(rng.sample(words, rng.randint(1, 8)))), UNKNOWN


def train_license_model(
    examples: Iterable[tuple[str, str]] | None = None,
) -> LicenseModel:
    """Train on a few thousand (paragraph, family or `UNKNOWN`) examples.

    Defaults to `generate_synthetic_paragraphs`. Every fourth example is held out for calibration.
    """
    examples = list(generate_synthetic_paragraphs() if examples is None else examples)
    random.Random(0).shuffle(examples)
    families = list(texts.LICENSE_NAMES)
    templates = [
        [_extract_bigrams(text) for text in _templates(family)] for family in families
    ]
    corpus = [
        *texts.NOTICE_TEMPLATES,
        *(text for family in families for text in _templates(family)),
    ]
    vocabulary = sorted(set().union(*map(n_grams, corpus)))

    features = _build_binary_features(
        [paragraph for paragraph, _ in examples], vocabulary
    )
    labels = np.array([[*families, UNKNOWN].index(family) for _, family in examples])
    held_out = np.arange(len(examples)) % 4 == 0
    targets = np.eye(len(families) + 1)[labels]
    weights, intercepts = _fit_regression(features[~held_out], targets[~held_out])

    probs = softmax((features[held_out] @ weights + intercepts).astype(float))[:, :-1]
    top_prob = np.clip(probs.max(axis=1), 1e-9, 1 - 1e-9)
    calibration = calibrate(
        np.log(top_prob / (1 - top_prob)), probs.argmax(axis=1) == labels[held_out]
    )
    weights_by_gram = dict(zip(vocabulary, weights.astype(float).round(4).tolist()))
    return LicenseModel(
        families, weights_by_gram, intercepts.tolist(), calibration, templates
    )


def _templates(family: str) -> list[str]:
    return [*texts.LICENSE_NAMES[family], *texts.CLAUSES.get(family, [])]


def _extract_bigrams(text: str) -> list[str]:
    return sorted(gram for gram in n_grams(text) if " " in gram)


def _build_binary_features(
    paragraphs: Sequence[str], vocabulary: Sequence[str]
) -> np.ndarray:
    gram_to_column = {gram: column for column, gram in enumerate(vocabulary)}
    features = np.zeros((len(paragraphs), len(vocabulary)), np.float32)
    for row, paragraph in zip(features, paragraphs):
        row[
            [
                gram_to_column[gram]
                for gram in n_grams(paragraph)
                if gram in gram_to_column
            ]
        ] = 1
    return features


def _fit_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    intercepts = np.zeros(targets.shape[1], np.float32)
    optimiser = Adam([weights, intercepts])
    for step in range(_TRAINING_STEPS):
        errors = (softmax(features @ weights + intercepts) - targets).astype(np.float32)
        gradients = [
            features.T @ errors / len(errors) + _L2_PENALTY * weights,
            errors.mean(axis=0),
        ]
        optimiser.step(gradients, rate=0.3 * (1 - step / _TRAINING_STEPS))
    return weights, intercepts
