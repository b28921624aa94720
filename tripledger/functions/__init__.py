"""Column expressions shared by the operators: text keys, money, dates."""
