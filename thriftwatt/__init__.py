"""Electricity sobriety analytics on Spark.

A week is *sober* when consumption is strictly below the level expected under normal weather.
The package loads consumption and weather feeds, identifies sober weeks and relates them to
temperature. See the README for an overview.
"""

__version__ = "0.1.0"
