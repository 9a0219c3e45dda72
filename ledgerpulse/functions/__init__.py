"""Column expressions shared by the operators: calendar arithmetic, money and business bands."""
