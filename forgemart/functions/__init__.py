"""Column expressions shared by the sources, models and reports."""
