"""Column expressions: splitting, strict parsing, action kinds and log levels."""
