"""Operators that turn a corpus of documents into training data for language models.

A document table has ``doc_id`` and ``text`` columns, and may have others. These rules apply to all
operators, in addition to those in their own docstrings:

- Null text is treated as empty, and text is never truncated.
- A document is identified by its ``doc_id`` and text. Ties between documents are broken by
  ascending ``doc_id``, with nulls last.
- Other columns never affect a result. An operator that passes its input columns through overwrites
  any that share a name with one of its output columns.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
