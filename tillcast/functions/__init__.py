"""Column expressions for calendar arithmetic, timestamp parsing and basic statistics."""
