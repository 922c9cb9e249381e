"""Reports: compositions of operators over the institutional-research tables.

Every report has a DataFrame-level function (tables in, DataFrame out) and a
``*_job(spark, data_dir)`` wrapper that reads the tables it needs.
"""
