"""Billing-risk analytics for healthcare claims on Apache Spark.

``plans`` contains the jobs that run against a directory of tables. They are composed from ``operators``
(DataFrame transformations), ``sources`` (reading and publishing) and ``streaming``.
"""

__version__ = "0.1.0"
