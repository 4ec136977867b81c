"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to the
tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
