"""Column expressions shared by the operators: text, time, JSON and rules."""
