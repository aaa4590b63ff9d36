"""Reports on the gold layer and the current listings, for users of the directory."""
