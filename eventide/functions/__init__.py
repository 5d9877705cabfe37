"""Column expressions used across jobs (built-in Spark functions only)."""
