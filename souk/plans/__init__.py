"""Table builders, reports and batch jobs over the marketplace tables."""
