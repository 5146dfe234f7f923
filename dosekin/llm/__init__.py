"""Text corpus preprocessing for language model training. Nothing else in the library depends on it.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column and ignore all other
columns, regardless of name. Unless documented otherwise, each returns one row per input row, even for
null or duplicate ids, treats null text as empty, and produces empty output for empty input.
Invalid UTF-8 bytes are decoded as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
