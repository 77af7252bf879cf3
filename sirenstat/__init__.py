"""sirenstat: fire-service incident response-time analytics on Spark.

The library turns raw incident logs into response, handling and total times,
cleans them with completeness checks and exact interquartile outlier trims,
and summarises them by borough, postal code, year and alarm severity beside
station coverage and road traffic volume.

Layout:

* ``functions``  - column expressions (timestamp parsing, durations, labels)
* ``sources``    - raw table schemas, readers, CSV sinks, output locations
* ``operators``  - DataFrame -> DataFrame building blocks (filters, exact
  quantiles, outlier trims, grouped statistics, joins, de-duplication)
* ``plans``      - end-to-end reports, each a function ``(spark, root)``
* ``streaming``  - Structured Streaming jobs over the same raw tables
"""

__version__ = "0.2.0"
