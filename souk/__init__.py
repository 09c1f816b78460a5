"""Marketplace analytics on Spark.

Loads raw multi-seller shop tables into a validated model, profiles their
quality and skew, computes sales, customer, seller and regional views,
builds read-oriented documents and keeps published collections in sync.
Every job is a DataFrame plan that Catalyst optimizes and the executors run.
"""

__version__ = "0.1.0"
