"""Acquisition channel costs, returns and budget allocation."""
