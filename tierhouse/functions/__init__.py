"""Column expressions that read dirty text strictly. All are built-in functions, and none fails on bad input."""
