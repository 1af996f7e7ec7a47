"""Column expressions for text, headers, URLs, timestamps and message payloads."""
