"""salesloom: a Spark-native warehouse for multi-channel pharmacy sales.

Direct sales come from an operational database; resellers deliver daily CSV
or XML files. The package validates and lands those files, unifies customers
across channels under stable keys, builds raw and staging layers, derives a
postcode lookup and exports daily feeds -- all as DataFrame plans that Spark
partitions and shuffles across a cluster.

Subpackages:

* ``functions``  -- Column expressions (keys, file names, dates, amounts).
* ``sources``    -- readers: parquet inputs, CSV/XML feed parsing, postcode
                    CSV, JDBC.
* ``sinks``      -- table and file writers (replace, append, merge, exports).
* ``operators``  -- joins, aggregations, windows, quality checks, graph and
                    sampling operators.
* ``plans``      -- warehouse models and end-to-end jobs.
* ``streaming``  -- Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
