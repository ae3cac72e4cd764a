"""txscore: find unusual card transactions in tables and streams with Spark.

The package scores transactions against sliding event-time windows, profiles
and standardizes labelled card datasets, and trains, applies and compares
isolation-forest and autoencoder detectors. Every operator takes and returns
Spark DataFrames or Columns, so the work runs on the cluster.

Subpackages:

* ``sources``   -- reading raw message tables, CSV lines and stored models.
* ``functions`` -- Column expressions: message decoding, z-scores, vectors.
* ``operators`` -- DataFrame operators: windows, profiles, splits, detectors.
* ``plans``     -- named end-to-end jobs of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming feeds for the live monitor.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package that run in Python workers (Arrow
# batch kernels, model parameter holders) travel with the task by value, so
# executors need no separate installation of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
