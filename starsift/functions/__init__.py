"""Column expressions for dates, text, sentiment classes and descriptive labels for statistics."""
