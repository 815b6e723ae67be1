"""Column expressions and per-shape helpers shared by the jobs."""
