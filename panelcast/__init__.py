"""Spark pipelines that use monthly account data to predict which clients will apply for credit next month."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy kernels with their tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
