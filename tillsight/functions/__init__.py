"""Column expressions shared by the operators: dates, money and display text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.
"""
