"""Column expressions shared by the jobs: football rules and name repair."""
