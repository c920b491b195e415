"""Column expressions shared by batch jobs and streams."""
