"""Operators that transform a text corpus into language model training data.

These modules build the Spark plans, and `kernels` contains the executor-side code. No other part of the library
imports this package. Its functions are pickled by value, so executors need its dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
