"""ordermart: a Spark-native warehouse and report library for a food delivery marketplace.

Raw customer, restaurant, courier, order and delivery exports are validated, rebuilt into a
star schema (six dimensions and one order fact) with exact decimal arithmetic, and reported on.
Every operator is a plain function from DataFrames to DataFrames, so Catalyst plans, prunes
and distributes the work; only the warehouse and streaming jobs run actions and write data.
"""

from ordermart.sources.raw import Raw, read_raw
from ordermart.plans.star import Star, build_star

__all__ = ["Raw", "Star", "read_raw", "build_star"]
