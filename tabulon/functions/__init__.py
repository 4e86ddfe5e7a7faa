"""Column expressions: take and return ``Column`` objects, so they stay inside generated code."""
