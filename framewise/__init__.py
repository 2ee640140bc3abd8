"""framewise: table and time-series analytics on Spark DataFrames.

User functions defined in this package (Arrow-batched parsers, grouped functions) are
shipped to Python workers by value, so workers need not have the package installed.
"""

import sys

try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except ImportError:
    pass
