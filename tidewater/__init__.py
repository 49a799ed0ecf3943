"""tidewater: batch and streaming analytics jobs on Apache Spark.

The package trains and audits elastic-net linear models from LIBSVM text,
moves Avro record datasets safely, profiles device location backups and
saved model registries, and runs standard genotype quality checks. Every job
is a DataFrame plan that Spark partitions, shuffles and optimizes; Python on
the driver only wires plans together and solves small dense problems whose
size depends on the feature count, never on the row count.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle
except ImportError:
    _cloudpickle = None

if _cloudpickle is not None:
    # Ship the package's functions with each task (pandas UDFs, grouped
    # maps), so executors run them without having the package installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
