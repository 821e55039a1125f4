"""Column expressions: week fields, device and section rules, rounding, date parsing."""
