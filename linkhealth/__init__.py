"""Spark jobs that find shops with dead product links and publish replacement URLs."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks.
# Executors then need the package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
