"""Labelled spans for a corpus that has none: made-up personal data set into its own sentences."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.columns import bounded_sample
from wardlake.llm.personal_patterns import KINDS, Span

EXAMPLE_CHARS = 96

# Templates for each kind of personal data, with hard negatives under None. 9 is a digit, N a number
# up to 255, W a word, D a top-level domain and X a hexadecimal digit.
_TEMPLATES = {
    "email": [
        "W@W.D",
        "W.W@W.D",
        "W.N@W9.W.D",
        "W_WN@W-W.D",
        "W+W@W.W.D",
        "W [at] W [dot] D",
        "W.W(at)W.D",
        "W[at]W.D",
    ],
    "ip": ["N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N"],
    "card": [
        "9" * 16,
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
    ],
    None: [
        "N",
        "9999",
        "N.9",
        "9.9.",
        "9.N.9",
        "N,999.99",
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "9999-9999",
        "99:99",
        "(9999)",
        "+N",
        "#999999",
        "@W",
        "W.D",
        "[W]",
        f'W = "{"X" * 40}"',
        "X" * 32,
    ],
}
_FILLER_TEXT = (
    "Please write to the office, or call if there is any question about the order."
)


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 4000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `num_examples` labelled texts from up to that many hash-sampled document excerpts.

    Words containing a digit or an at sign are removed first, as they could be unlabelled PII.
    """
    max_start = F.greatest(F.length("text") - 2 * EXAMPLE_CHARS, F.lit(1))
    start = F.pmod(F.xxhash64("doc_id", F.lit(seed)), max_start) + 1
    excerpts = docs.select("doc_id", F.substring("text", start, 2 * EXAMPLE_CHARS))
    sampled_rows = bounded_sample(
        excerpts, "doc_id", docs.count(), num_examples
    ).collect()
    sampled_texts = sorted(text for _, text in sampled_rows if text)
    contexts = [
        re.sub(r"\S*[0-9@]\S*", "", text) for text in [*sampled_texts, _FILLER_TEXT]
    ]
    rng = random.Random(seed)
    return [_generate_example(rng.choice(contexts), rng) for _ in range(num_examples)]


def _generate_example(context: str, rng: random.Random) -> tuple[str, list[Span]]:
    words = re.findall(r"\S+\s*", context + " ") or _FILLER_TEXT.split()
    text = ""
    spans = []
    word_idx = rng.randrange(len(words))
    while len(text) < EXAMPLE_CHARS:
        if rng.random() < 0.25:
            kind = rng.choice([*KINDS, "email", None, None])
            value = _fill_template(rng.choice(_TEMPLATES[kind]), rng)
            prefix, suffix = rng.choice(
                [("", "")] * 8 + [("<", ">"), ('"', '"'), ("to:", "")]
            )
            start = len(text) + len(prefix)
            if start + len(value) <= EXAMPLE_CHARS:
                spans += [Span(kind, start, start + len(value))] if kind else []
                separator = rng.choice(
                    [" ", " ", " ", ". ", ", ", "\n", ".\n", "!! ", "%%% "]
                )
                text += prefix + value + suffix + separator
        text += words[word_idx % len(words)]
        word_idx += 1
    return text[:EXAMPLE_CHARS], spans


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "D": lambda: rng.choice(["com", "org", "net", "de", "fr", "co.uk"]),
        "X": lambda: rng.choice("0123456789abcdef"),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
