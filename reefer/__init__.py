"""reefer: refrigerated produce storage analytics on Spark.

Turns cold-room sensor telemetry, weather, stock movements and lot events
from any number of plants into energy, efficiency, throughput and quality
tables.  Operators are plain ``DataFrame -> DataFrame`` functions built on
the DataFrame, SQL and Structured Streaming APIs; ``reefer.plans`` chains
them into jobs that land tables, and ``reefer.jobs`` runs each job over a
folder of raw Parquet tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so the few
# pandas steps run on executors that do not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
