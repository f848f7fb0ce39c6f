"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions travel to the Python workers with their code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
