"""A production and downtime data mart for oil and gas assets, built on PySpark."""

from gaugebook.session import build_session
from gaugebook.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
