"""Batch jobs, grouped by purpose.

Each module has up to three kinds of function:

* transformations take DataFrames and return a DataFrame;
* jobs take a ``Store`` or locations, write tables, and are idempotent;
* queries take ``(spark, tables_dir)`` and run one of the above over a directory of Parquet tables.
  A query never modifies that directory: any job output is written to a scratch store.
"""
