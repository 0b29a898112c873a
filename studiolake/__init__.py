"""Warehouse, KPIs, live tables and models for membership businesses with bookable classes."""

from studiolake.policy import Policy

__all__ = ["Policy"]
