"""Models over the clean hourly series, trained and applied with Spark MLlib.

Training runs on the executors (MLlib estimators over DataFrames); features
are built with built-in expressions and joins, and every model is fitted on
the whole eligible table.
"""
