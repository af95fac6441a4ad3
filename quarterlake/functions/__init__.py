"""Column expressions for string conversion, the quarterly calendar and strict JSON parsing."""
