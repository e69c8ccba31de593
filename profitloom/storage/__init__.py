"""Storage for intermediate tables, published files and state persisted between runs."""
