"""Column expressions for URLs, HTML, JSON, dates, text and keys."""
