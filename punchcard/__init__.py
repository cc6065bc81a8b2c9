"""Customer purchase and loyalty analytics on Apache Spark.

The package turns a bag of restaurant purchases, a menu price list and loyalty
enrollments into customer, product and membership reports.  Every analysis is
a function from DataFrames to a lazy DataFrame built from Spark's built-in
relational operators, so Catalyst plans it and the cluster runs it.

Sub-packages:

* ``sources``    -- table schemas, typed reads, the writable store, feed schemas
* ``functions``  -- reusable column expressions (pricing, points, validation, calendar)
* ``operators``  -- the analyses themselves
* ``plans``      -- jobs that read a data folder, run analyses and write results
* ``streaming``  -- Structured Streaming loaders and running aggregates over feeds
"""

__version__ = "0.1.0"
