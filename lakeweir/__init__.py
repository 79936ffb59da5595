"""Change data capture into a Parquet data lake and document question answering, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors can run its Python helpers without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
