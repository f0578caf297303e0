"""Preparation of text corpora for training: cleaning, de-duplication, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Functions go to Python workers by value, so workers need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
