"""Operators that prepare text, embeddings and web pages for training.

Near-duplicate detection, quality and URL filters, secret scanning, main-text
extraction, removal of repeated passages, source mixing and sequence packing.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
