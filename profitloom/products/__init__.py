"""Product profitability: catalog health, contribution, sales and market basket analysis."""
