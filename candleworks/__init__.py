"""Market time-series pipelines on Spark: collection, bar storage, quality gates, trading and analysis."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
