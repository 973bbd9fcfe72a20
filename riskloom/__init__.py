"""riskloom: default-risk analytics for card-spend data, written as Spark jobs.

The package turns raw card transactions and a customer feature store into
trailing-window behaviour features, customer-merchant graph features,
point-in-time training sets, a stacked default-risk model, scored and explained
customers, and monitoring tables. Every operator is a ``DataFrame -> DataFrame``
function, so jobs compose with ``DataFrame.transform`` and Catalyst plans the
whole chain.

Layout:

* ``riskloom.sources``   - readers and cleaners for the landed tables.
* ``riskloom.functions`` - column expressions shared by operators.
* ``riskloom.operators`` - temporal, graph, metrics, monitoring, model and
  explanation operators.
* ``riskloom.plans``     - whole jobs over a folder of tables, one function per
  job, each taking ``(spark, data_dir)``.
* ``riskloom.streaming`` - Structured Streaming jobs over the authorisation topic.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (pandas UDFs, mapInPandas steps) are shipped
# with their code, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
