"""Cleanse, route and load customer sign-up records with Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and
``Column -> Column`` functions, plus batch and streaming jobs composed
from them:

* ``recordprep.functions``  - column expressions (capitalizing, noise
  stripping, name merging, date reading, routing keys, arithmetic).
* ``recordprep.sources``    - readers for delivered line tables and
  delimited files.
* ``recordprep.operators``  - record-level operators (required fields,
  de-duplication, routing, schema conforming, side inputs, clustering,
  sketches, sampling, pair model).
* ``recordprep.sinks``      - catalog tables, text reports, run audit.
* ``recordprep.plans``      - the jobs and reports, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``recordprep.streaming``  - Structured Streaming loads.
"""
