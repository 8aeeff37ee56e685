"""LSTM forecasting and backtesting on daily price bars, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
