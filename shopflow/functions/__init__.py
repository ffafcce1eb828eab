"""Column expressions built from Spark's own functions, so they stay inside
whole-stage code generation: times, id lists, text tokens, JSON fields,
hashes, calendar periods and vector arithmetic."""
