"""Spark jobs that join market prices and social sentiment into a research panel."""

from marketpanel.session import build_session
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.store import Store

__all__ = ["DataFolder", "Store", "build_session"]
