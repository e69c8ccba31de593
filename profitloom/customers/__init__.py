"""Customer analytics: purchase behavior, retention and lifetime value."""
