"""Column expressions for business time, strict text parsing and monetary amounts."""
