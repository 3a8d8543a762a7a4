"""Runnable queries: each ``*_query(spark, folder)`` reads the tables in ``folder``."""
