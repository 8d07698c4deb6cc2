"""Vehicle motion-sensor analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few Python functions that run on executors are serialised with their
# tasks. Executors then do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
