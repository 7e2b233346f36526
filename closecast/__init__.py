"""Closecast: Spark jobs that forecast the next closing price for baskets of tickers.

``functions`` contains scalar expressions and the array routines that run inside tasks,
``operators`` the DataFrame transformations, ``sources`` the table definitions, ``plans`` the batch jobs and
reports, and ``streaming`` the streaming jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
