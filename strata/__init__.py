"""strata: a retail warehouse on Spark.

Raw sources land in a Bronze layer with lineage columns, are cleaned into
Silver, kept as type 2 customer history and Data Vault tables, and are
aggregated into Gold daily sales and reports.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.

Package layout:

* ``functions``  column expressions (text rules, hashing, clocks)
* ``sources``    readers and writers: source tables, CSV lines, JDBC, layers
* ``operators``  reusable DataFrame -> DataFrame operators
* ``plans``      warehouse jobs that compose operators over stored tables
* ``streaming``  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
