"""Promotion targeting analytics on Spark.

Operators take and return Spark DataFrames. They cover data quality, descriptive
statistics, statistical tests, response models and their evaluation, segmentation,
doubly robust treatment effects, profit-based targeting, pilot cohorts, and model
monitoring over a scored log.
"""

__version__ = "0.1.0"
