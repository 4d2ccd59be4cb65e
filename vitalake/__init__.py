"""vitalake: preparing and checking insurance records with Spark DataFrames.

The package is organised by role:

- ``sources``: reading and writing tables (Parquet lake tables, CSV dialects,
  catalog tables, seeds, JDBC warehouses).
- ``functions``: column expressions for parsing locale numbers and dates,
  reading JSON documents, and the string similarity kernels.
- ``operators``: generic DataFrame operators (projections, profiling
  aggregates, integrity checks, best-match joins).
- ``plans``: the insurance jobs composed from the operators.
- ``streaming``: the incremental consultation preprocessing.
"""

__version__ = "0.1.0"
