"""Sales, customer and retention analytics for a music store, on Apache Spark."""

from tillroll.session import build_session
from tillroll.sources.store import Store
from tillroll.sources.stored_table import StoredTable
from tillroll.streaming.runner import Pace

__all__ = ["Pace", "Store", "StoredTable", "build_session"]
