"""Column expressions that take column names or SQL strings, and helpers for Python workers."""
