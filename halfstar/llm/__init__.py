"""Text preprocessing for language-model training: extraction, filtering, deduplication, formatting and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so that executors need only their third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
