"""Spark jobs for monthly product, price and contract snapshots of an energy supplier.

The few Python functions that run inside Spark tasks (pandas UDFs) are
shipped to the workers by value, so executors do not need this package
installed to run them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
