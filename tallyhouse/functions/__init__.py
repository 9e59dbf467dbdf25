"""Column expressions: text, time, strict JSON and type coercion."""
