"""Reusable DataFrame transformations from which the jobs are composed."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
