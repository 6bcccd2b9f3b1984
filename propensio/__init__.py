"""Spark-native propensity modelling.

Builds and profiles feature tables, cleans and encodes training data, trains, tunes,
evaluates and calibrates gradient-boosted acceptance models, and scores batches or
streams of requests into ranked probability tiers. Everything runs as DataFrame /
Spark SQL / MLlib / Structured Streaming work; nothing is pulled whole to the driver.
"""

__version__ = "0.1.0"
