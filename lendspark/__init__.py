"""Borrow-rate forecasting and inventory allocation for a securities-lending desk, on Spark."""

__version__ = "0.1.0"
