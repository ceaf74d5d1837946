"""Data mining on purchases and accounts: market basket analysis, similarity search, deduplication and id linkage."""
