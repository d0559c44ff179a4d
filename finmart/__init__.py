"""finmart: a finance warehouse built from raw extracts with Spark DataFrames.

Raw payables, receivables, expense claims, budgets and ledger lines go
through staging, profiling, USD conversion, a calendar, ten dimensions and
five facts, and feed cash, collection, payment and budget measures.
"""

__version__ = "0.1.0"
