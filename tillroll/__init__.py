"""Retail analytics on Spark: sales reports, customer profiles and store experiments."""

from tillroll.functions.dates import Period
from tillroll.sources.warehouse import Warehouse

__all__ = ["Period", "Warehouse"]
