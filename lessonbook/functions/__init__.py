"""Column expressions shared by the operators: money, dates, text and JSON."""
