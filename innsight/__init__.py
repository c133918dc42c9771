"""innsight: hotel operations analytics on Apache Spark.

Billing, occupancy, booking conflicts, receivables, guest analytics, set-based
front-desk commands, streaming upkeep of invoices and rooms, data-quality rules
and access analytics, all written with the public DataFrame and SQL APIs.

Operators are pure functions from a :class:`~innsight.sources.tables.Snapshot`
(a mapping of table name to DataFrame) to DataFrames. The functions in
:mod:`innsight.plans.run` wrap them as jobs of ``(spark, path)`` that read a
folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

from innsight.sources.tables import Snapshot, load_tables

# Functions of this package that run inside Python workers (ordered folds,
# stateful stream steps) travel by value, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Snapshot", "load_tables"]
