"""Models of conversion propensity, amount and timing, each evaluated on held-out data."""
