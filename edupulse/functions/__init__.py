"""Column expressions shared by the cleaning, parsing and reporting code."""
