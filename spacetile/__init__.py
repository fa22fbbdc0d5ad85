"""spacetile: spatial and spatio-temporal analytics on Spark DataFrames.

Subpackages: ``functions`` (parsing, predicates, cells, SQL functions),
``operators`` (queries, grid joins, zones, hot cells, estimates), ``sources``
(tables, loaders, writers), ``plans`` (one job per query over a folder of raw
tables) and ``streaming`` (continuous versions of the trip jobs).
"""
