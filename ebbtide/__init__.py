"""Subscription analytics and churn scoring on Apache Spark.

Layers, from lowest to highest: ``functions`` build column expressions, ``operators`` and ``ml``
transform DataFrames, ``sources`` read and write files, ``jobs`` and ``streaming`` maintain
``Warehouse`` tables, and ``plans`` each run one query directly against a directory of staged data.
"""

__version__ = "0.1.0"
