"""Reusable DataFrame transformations that the jobs are built from."""

import sys

from pyspark import cloudpickle

# Pickle the few numpy helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
