"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with ``doc_id`` and ``text``, plus ``lang`` or ``source`` where documented.
Unless documented otherwise, operators handle edge cases as follows:

* Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD. Text is never truncated.
* Reports return one row per input row, including duplicates and rows with a null ``doc_id``.
* Reports return ``doc_id`` and their output columns. Filters return the input columns unchanged.
  Extra input columns are never read, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
