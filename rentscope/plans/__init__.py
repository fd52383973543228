"""Whole jobs and one function per named query.

Every query function takes ``(spark, data_dir)``: the folder holding the
delivery's Parquet tables (listings, calendar, reviews, neighbourhoods,
holidays). It reads those tables and returns a DataFrame. Job-type queries
also write their outputs under ``rentscope.session.dataset_root``.
"""
