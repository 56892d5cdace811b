"""Column expressions shared by the reports: list tokens, wall-clock times, hashing."""
