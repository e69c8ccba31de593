"""Customer retention models. Each is trained only on data available at its cutoff."""
