"""palletwise: warehouse labour costing, extract loading and reporting on Spark.

The package is organised by layer:

* ``functions``  - column expressions (minute arithmetic, packed dates, clocks, ratios)
* ``operators``  - relational building blocks (either-end joins, interval containment,
  unique-key filters, upserts, unpivots, pro-rata allocation)
* ``sources``    - reading tables, staging extract files, writing period tables
* ``plans``      - the jobs: WMS and EWM labour costing, loads, repairs and reports
* ``streaming``  - continuously running versions of the loads and the hours job

Every job is a function from DataFrames to a DataFrame, so Catalyst sees one plan per job.
Functions ending in ``_from_tables`` read the named Parquet tables under a base folder and
apply the job with its default parameters.
"""

__version__ = "0.1.0"
