"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

A corpus is a DataFrame with an integer `doc_id` column, a `text` column and any other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
