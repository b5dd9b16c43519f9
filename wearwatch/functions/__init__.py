"""Column expressions for numbers, timestamps, health bands and sensor arrays."""
