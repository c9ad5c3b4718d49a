"""Column expressions for cleaning spreadsheet cells (codes, amounts, dates,
text, flags, rates, contacts).  All are native Spark expressions."""
