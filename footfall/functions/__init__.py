"""Column expressions shared by all jobs. None of them uses a Python UDF."""
