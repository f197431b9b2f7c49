"""Column expressions for monetary amounts, dates, text, plan ETags and strict JSON parsing."""
