"""Column expressions shared by the operators: money, parsing, text and formats."""
