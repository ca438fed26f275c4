"""Corpus preparation for language model training: archiving, filtering, deduplication, scoring and tokenization."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
