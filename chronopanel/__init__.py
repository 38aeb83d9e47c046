"""Preprocessing, diagnostics and forecasting for panels of time series on Apache Spark."""

import sys

from pyspark import cloudpickle

from chronopanel.panel import DAY, MONTH, WEEK, Grain, Panel

__all__ = ["DAY", "MONTH", "WEEK", "Grain", "Panel"]

# Pickle task functions by value, so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
