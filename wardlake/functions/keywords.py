"""Text classification using ordered keyword lists."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(text: Column, keywords: Mapping[str, Sequence[str]]) -> Column:
    """Return the first label with a keyword that is a substring of `text`, or null if none."""
    patterns = {
        label: "|".join(map(re.escape, words)) for label, words in keywords.items()
    }
    return F.coalesce(
        *(
            F.when(F.rlike(text, F.lit(pattern)), label)
            for label, pattern in patterns.items()
        )
    )
