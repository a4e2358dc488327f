"""Warehouse analytics: team detection, approximate aggregates and statistical models."""
