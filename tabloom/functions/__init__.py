"""Column expressions that use only Spark SQL built-ins, so they run in generated code."""
