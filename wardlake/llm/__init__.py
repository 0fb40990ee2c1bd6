"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise:

- all input rows and columns are preserved, and results are added as new columns;
- a result column overwrites an input column of the same name;
- null text is treated as empty, and text is never truncated;
- duplicate rows get identical results, and empty input produces empty output.
"""
