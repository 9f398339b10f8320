"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so the package
# need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
