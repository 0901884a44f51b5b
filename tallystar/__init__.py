"""A payments and fraud warehouse on PySpark.

``functions`` holds column expressions, ``operators`` transforms DataFrames, ``sources`` reads and
publishes tables, and ``plans`` and ``streaming`` combine them into jobs taking ``(spark, source)``.
"""

__version__ = "0.1.0"
