"""Corpus preparation for language models: filtering, deduplication, tokenization and packing.

The rest of the library doesn't depend on this package. Its executor-side code is pickled by value
and shipped with each task, so executors need the third-party dependencies but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
