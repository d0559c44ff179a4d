"""Column expressions: text keys, decimal money and calendar attributes."""
