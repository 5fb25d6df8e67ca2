"""Column expressions shared by the operators: exact money arithmetic, calendar keys, names."""
