"""Models trained on the shop's data. Each uses a holdout set so it can be evaluated from its output."""
