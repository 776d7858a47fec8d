"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, pandas and PyArrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
