"""Job definitions, one package per domain.

A module provides up to three layers for each job:

* plain ``DataFrame -> DataFrame`` transformations;
* ``start_*(df, output, spec, ...)``, which starts the job as a streaming query on any source;
* a batch report ``name(spark, data_dir)``, which runs the job over a directory of archived tables
  and returns its result. An adjacent ``name.sql`` file contains the equivalent DuckDB query.
"""
