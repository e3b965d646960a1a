"""Column expressions for money, wall-clock time, file names and CSV text."""
