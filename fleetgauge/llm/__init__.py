"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a ``text``
column, ignores all other columns regardless of name, treats null text as empty, and returns one row
per input row. Empty input therefore produces an empty result.

Task code is pickled by value and shipped with the job, so executors don't need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
