"""Task timing and derived metrics for performance, schedule adherence and load."""
