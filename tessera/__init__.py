"""tessera: road-network preparation, dump ETL, relational reports, statistics and
model training expressed as Spark DataFrame jobs.

Every public function takes and returns DataFrames (model fits also return the
fitted model). Plans in :mod:`tessera.plans` take ``(spark, base)`` where
``base`` is a folder holding one Parquet table per name.
"""

import sys as _sys

__version__ = "0.1.0"

try:
    # Ship the package's own Python code (the shapefile source, grouped writers)
    # with each task, so executors need not have it installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass
