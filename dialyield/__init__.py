"""Analytics for outbound call centres on Spark.

``plans`` and ``streaming`` define the jobs, ``operators`` provides DataFrame transformations,
``functions`` provides column expressions, and ``sources`` handles table reads and writes.
"""

import sys

from pyspark import cloudpickle

from dialyield.settings import Settings

__all__ = ["Settings"]

# Pickle the few executor-side helpers by value so that executors need NumPy, pandas and PyArrow
# installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
