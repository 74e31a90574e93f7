"""Column expressions, and the few numeric helpers that run inside tasks."""
