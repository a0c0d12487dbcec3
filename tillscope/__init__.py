"""Analytics for an online shop's catalogue, customers, visits and orders, on Apache Spark."""

__version__ = "0.1.0"
