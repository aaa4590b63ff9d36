"""Entity resolution for businesses listed under multiple ids, which exact deduplication misses."""
