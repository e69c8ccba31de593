"""Warehouse labor, rent and throughput metrics derived from the shift log."""
