"""Column expressions shared by the operators: dates, rounding and metrics."""
