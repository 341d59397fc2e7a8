"""tidemark: Spark-native demand modelling, model tuning and recommendation jobs.

The package is organised by role:

* ``sources``   - explicit table schemas and readers for the input tables.
* ``functions`` - reusable Column expressions (demand formula, rounding, hashing).
* ``operators`` - DataFrame -> DataFrame building blocks that chain with ``df.transform``.
* ``plans``     - end-to-end jobs that read tables from a folder and compose operators.
* ``streaming`` - Structured Streaming jobs for the sales and session feeds.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas UDFs) pickle the package's functions by value, so executors run them
# without the package being installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
