"""Sync warehouse tables from full snapshots and JSON feeds with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value the few Python helpers that run inside tasks,
# so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
