"""Operators that turn a table of documents into training data for language models.

A document has a `doc_id` and a `text`. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need numpy and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
