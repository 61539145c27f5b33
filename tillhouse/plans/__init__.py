"""Warehouse jobs, reports and dashboard datasets.

Every public job here has two forms: a pure function over DataFrames, and a
``*_job(spark, landing_dir)`` entry point that reads the landing tables from a
folder and returns the result DataFrame.
"""
