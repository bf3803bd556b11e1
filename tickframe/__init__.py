"""tickframe: equity-panel analytics on Spark.

Daily price store, technical indicators, the monthly feature table, a
clustered max-Sharpe strategy, and the valuation and correlation studies,
written as DataFrame jobs.

The package's functions are pickled by value when Spark ships grouped
Python functions to executors, so executors need pandas and NumPy but not
an installed copy of this package (``--py-files`` works as well).
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__version__ = "0.1.0"
