"""Analyses, one module per domain.  Each ``*_job(spark, root)`` reads the raw
tables under ``root`` and returns its result DataFrame; the functions they call
take and return DataFrames and can be reused on any source."""
