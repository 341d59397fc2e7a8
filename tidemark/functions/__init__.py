"""Reusable Column expressions."""

from tidemark.functions import common, demand

__all__ = ["common", "demand"]
