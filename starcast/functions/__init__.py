"""Column expressions built from native Spark functions, and NumPy routines that run on executors."""
