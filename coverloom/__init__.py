"""Analytics, warehousing and change data processing for insurance plan documents on Spark."""

__version__ = "0.2.0"
