"""Column expressions shared by the operators: field splitting, strict number
parsing, tokenizing, guards and time conversions. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
