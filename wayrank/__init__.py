"""Rank new users' likely travel destinations from account and clickstream data using Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
