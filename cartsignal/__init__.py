"""Clickstream features, purchase-propensity models and model monitoring on Apache Spark."""

__version__ = "0.1.0"
