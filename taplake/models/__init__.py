"""Models trained on lakehouse data to predict brewery types and task durations and detect duplicates and outliers."""
