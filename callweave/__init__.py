"""Call-transcript analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` the
readers and stored tables, ``loading`` the three-stage load pipeline, ``streaming`` its streaming
jobs, ``learning`` the ML models and ``plans`` the predefined jobs over a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python functions that run inside tasks, so this package does not need
# to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
