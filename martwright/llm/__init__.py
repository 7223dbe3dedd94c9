"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with `doc_id` and `text` and handles edge cases the same way:

- `doc_id` is the primary key. Rows with a null `doc_id` are dropped, and duplicates are resolved by
  keeping the row with the lexicographically greatest text.
- Null text is treated as empty. Operators that return text preserve nulls.
- Texts are never truncated, regardless of length.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
