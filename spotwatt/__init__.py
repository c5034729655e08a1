"""Spark pipelines that derive market signals from electricity spot prices and declared production."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions used in tasks by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
