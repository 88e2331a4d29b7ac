"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator as functions over DataFrames; ``jobs`` applies
them to the stored tables of a folder.  Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel by value, so workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
