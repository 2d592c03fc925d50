"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Every input row produces one output row, including duplicate rows and rows with a null id.
- Null text is treated as empty, and text is never truncated.
- Operators read only the columns they reference, so other columns cannot cause name collisions.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package. Its task code is pickled by value, so executors need not install it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
