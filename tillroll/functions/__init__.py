"""Column expressions shared by the operators: parsing, days, money, lookups."""
