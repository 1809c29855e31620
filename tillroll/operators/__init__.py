"""DataFrame operators of the close; each takes and returns DataFrames (lazy plans)."""
