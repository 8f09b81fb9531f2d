"""National and state accounts."""
