"""Column expressions: calendar parts, durations, weekday codes, key-hash splits."""
