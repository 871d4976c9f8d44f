"""Column expressions: header roles, export times, deadlines and scoring."""
