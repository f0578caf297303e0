"""tidemark: analytics on keyed event logs with Spark.

Reads keyed logs (partition, offset, ts, key, value) as tables or streams,
keeps counts and running totals correct under updates, retractions and
deletes, enriches events from a changing table, and publishes results as
final tables or changelogs.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions go to Python workers by value, so workers need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
