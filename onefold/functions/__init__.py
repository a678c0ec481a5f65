"""Column expressions and small DataFrame helpers. None of them triggers a Spark job."""
