"""Event-log processing on Spark DataFrames.

The library treats a keyed, partitioned log (one row per delivered record in
the envelope schema) as an ordinary DataFrame, batch or streaming, and offers:

* ``sources``   reading topics, ledgers and landed request bodies
* ``sinks``     appending to topic folders, landing documents, upserting tables
* ``functions`` column helpers: frames, hashing partitioners, headers, codecs
* ``operators`` DataFrame -> DataFrame building blocks (decode, route, order,
                progress tracking, monitoring)
* ``plans``     complete jobs over a folder of Parquet tables
* ``streaming`` Structured Streaming versions of the stateful jobs
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with the tasks that use it (Arrow UDFs, state
# functions), so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["envelope", "session"]
