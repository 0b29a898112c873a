"""Column expressions for UTC time, rates and rounding, business rules and reshaping."""
