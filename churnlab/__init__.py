"""Customer-churn and credit-default analytics on Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations and model fitting,
``sources`` readers and writers. ``plans`` and ``streaming`` combine them into runnable jobs.
"""

__version__ = "0.1.0"
