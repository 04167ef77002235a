"""Text preprocessing for LLM training: cleaning, deduplication, filtering and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
