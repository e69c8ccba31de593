"""Per-file decoders for inputs that Spark can't read natively, using only the standard library.

This package is pickled by value with each task, so executors don't need profitloom installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
