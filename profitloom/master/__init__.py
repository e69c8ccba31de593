"""The master table (cleaned order lines joined to customers and products) and its quality checks."""
