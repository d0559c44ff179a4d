"""Generic DataFrame operators the finance model is built from."""
