"""Quantity-weighted text analytics for open-data declaration feeds, on Spark.

The package ingests JSON feeds, infers column types, stores Parquet zones and
reports how much declared quantity stands behind each word of free-text
fields, by year and class.  Every operator is a plain function over Spark
``DataFrame`` objects, so plans stay declarative and Catalyst does the
physical planning.

Layout:

* ``functions``  -- column expressions (tokens, weights, classes, names).
* ``operators``  -- reusable ``DataFrame -> DataFrame`` building blocks.
* ``sources``    -- readers for tables, fetched payloads, zones and manifests.
* ``sinks``      -- writers: Parquet zones, catalog tables, merges.
* ``plans``      -- the named jobs, each ``(spark, data_dir) -> DataFrame``.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.

The package is registered for pickling by value, so executors can run its
helpers without the package being installed on them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
