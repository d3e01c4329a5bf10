"""Load, model, validate and analyse marketplace data on Apache Spark."""

from martwright.session import configure, create_session
from martwright.sources.warehouse import Warehouse

__all__ = ["Warehouse", "configure", "create_session"]
