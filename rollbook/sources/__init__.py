"""Export readers and atomic writers that never expose partial results."""
