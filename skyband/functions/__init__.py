"""Column expressions shared by the operators: code cleaning, period labels,
orderings and number formatting. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""
