"""Batch jobs: extract, enrich, upsample, transform and load. Each reads and validates its input, then publishes a snapshot."""
