"""Basketball box scores, fantasy projections and backtests on Apache Spark.

``functions`` contains column expressions, ``operators`` generic DataFrame operations, ``plans`` the
basketball logic as DataFrame transformations, and ``sources`` all I/O.
``jobs`` and ``streaming`` combine these into schedulable entry points.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's Python functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
