"""Early-warning analytics on Spark that derive ranked alert levels from weather readings and incident reports."""

import sys

from pyspark import cloudpickle

from stormwarden.config import Settings

# Pickle the NumPy helpers used inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings"]
