"""Column expressions shared by the operators: tokenising, strict parsing and encryption."""
