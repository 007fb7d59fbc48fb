"""Data quality checks, profiling and the quality gate between silver and gold."""
