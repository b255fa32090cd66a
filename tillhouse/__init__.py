"""Tillhouse: a retail sales warehouse on Spark that loads source CSV files into a star schema."""

from tillhouse.settings import Settings
from tillhouse.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse"]
