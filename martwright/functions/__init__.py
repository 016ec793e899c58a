"""Column expressions that implement the warehouse's business rules using only Spark built-ins."""
