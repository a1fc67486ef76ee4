"""Schemas, the extract reader and table writers."""

from marketlens.sources.extracts import Extracts
from marketlens.sources.schemas import EXTRACT_SCHEMAS

__all__ = ["Extracts", "EXTRACT_SCHEMAS"]
