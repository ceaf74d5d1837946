"""Structured Streaming jobs that incrementally update saved tables.

No job drops late data by default, and results do not depend on arrival order or micro-batch
boundaries. Counts and sums are kept in Spark's state store; jobs that quarantine rows or must
retract an earlier contribution keep their state in the saved tables instead.
"""
