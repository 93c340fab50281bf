"""Column expressions shared by the operators: rounding, calendar and hash draws."""
