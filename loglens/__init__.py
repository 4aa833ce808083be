"""loglens: DataFrame operators and Spark jobs for search logs, number files,
people and account tables, sales streams and message topics.

Every operator is a function from DataFrames (and column names or parameters)
to a lazy DataFrame, so Catalyst plans the whole job.  The ``plans`` package
binds the operators to concrete input tables; ``streaming`` runs the same
logic as Structured Streaming queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "workspace"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions are sent to the Python workers as the driver has them.  Workers still import
# the package for objects that are broadcast or kept between tasks.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
