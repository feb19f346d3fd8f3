"""DataFrame transformations that process all stocks and dates at once."""
