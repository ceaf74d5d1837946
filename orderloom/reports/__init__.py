"""Reports on customers, segments, sales and products."""
