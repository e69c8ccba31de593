"""Profit and loss: monthly filings, reconciliation and revenue drivers."""
