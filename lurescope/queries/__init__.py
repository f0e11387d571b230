"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory holds one ``<name>.parquet`` per table; the README lists them. Each query is
self-contained: it builds any context or model it needs, and writes only to scratch storage. To persist
outputs, or to reuse one scoring run across reports, use ``lurescope.plans`` and ``lurescope.reports``.
"""
