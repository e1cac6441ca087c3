"""Column expressions and the business constants the reports count with."""
