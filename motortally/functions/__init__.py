"""Column expressions for text, numbers, calendar periods and file name tags."""
