"""starledger: a Spark engine for a retail sales warehouse.

It profiles and cleans raw order-line extracts, builds a star schema (date,
customer, product and region dimensions around a sales fact), publishes a
load only when its data-quality gates pass, and answers revenue, profit,
ranking, basket, growth and moving-average reports, all as Spark DataFrame
jobs.
"""

__version__ = "0.1.0"
