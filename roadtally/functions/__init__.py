"""Column expressions for reading free text: dates, numbers, places, replies, paths."""
