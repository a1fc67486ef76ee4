"""Reusable relational building blocks."""

from marketlens.operators.latest import latest_per_key
from marketlens.operators.ranking import top_k, top_k_per_group

__all__ = ["latest_per_key", "top_k", "top_k_per_group"]
