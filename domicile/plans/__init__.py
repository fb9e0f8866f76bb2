"""Batch jobs, grouped by domain.

A module exposes up to three layers for each pipeline:

- a *transform* from DataFrames to a DataFrame, which contains the business logic;
- a *job* that takes paths as keyword arguments and reads, transforms and writes the data;
- a *query* that takes `(spark, data_dir)` and runs on a data directory with default settings. If
  there is a job, the query runs it in a new working directory and returns its output.

A `.sql` file named after a query contains the equivalent DuckDB SQL, used by the tests.
"""
