"""Column expressions for the lending desk's formulas, independent of any table schema."""
