"""A data lake and analytics for market tick data, built on Apache Spark."""

import sys

from pyspark import cloudpickle

from ticklake.session import build_session
from ticklake.sources.lake import Lake

__all__ = ["Lake", "build_session"]

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
