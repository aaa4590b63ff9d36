"""Column expressions for text cleaning, coordinates, JSON values, timestamps and comparisons."""
