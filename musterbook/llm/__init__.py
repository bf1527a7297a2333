"""Corpus preparation for language model training: scoring, deduplication, decontamination and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
