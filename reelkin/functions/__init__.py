"""Column expressions: vector arithmetic, text formats and messages."""
