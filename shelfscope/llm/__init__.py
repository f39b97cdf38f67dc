"""Prepare a text corpus for training language models: filter, deduplicate, count and pack.

Each operator takes and returns DataFrames. ``jobs`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
