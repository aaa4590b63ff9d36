"""A medallion lakehouse for a brewery directory, built on PySpark.

Listings are extracted from paginated JSON feeds, landed as files (bronze), validated, conformed
(silver) and aggregated (gold). The other packages monitor, maintain and analyse these layers.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialized with the task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
