"""Business rules as ``Column -> Column`` expressions, all built from native Spark functions."""
