"""Prepare a text corpus for training: filtering, deduplication, scoring, tokenization and search.

Each operator reads only the specified columns and returns only its own output columns, so other
input columns never affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
