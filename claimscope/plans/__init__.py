"""Named queries: each takes `(spark, data_dir)` and computes a result from a directory of tables.

Each query builds its intermediate artifacts, such as cleaned claims or a model, in scratch space.
Use `claimscope.jobs` to build them once and persist them.

Equivalent DuckDB statements are stored next to each topic's `queries.py`; see `cross_check`.
"""
