"""Models trained on bar and quote data."""
