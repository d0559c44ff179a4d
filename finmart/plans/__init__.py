"""The finance warehouse: staging, silver, dimensions, facts, checks and measures."""
