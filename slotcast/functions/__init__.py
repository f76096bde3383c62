"""Column expressions shared by every operator. All are native Spark expressions."""
