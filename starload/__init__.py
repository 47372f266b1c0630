"""Incremental lakehouse loads and star-schema analytics for vehicle sales, on Spark."""

from starload.checks import CheckFailed
from starload.plans.load import run_load
from starload.sources.deliveries import Deliveries, Dialect
from starload.tables.lake import Lake

__all__ = ["CheckFailed", "Deliveries", "Dialect", "Lake", "run_load"]
