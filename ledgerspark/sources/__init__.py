"""Input sources: schemas, file parsers and row-level business rules."""
