"""The library's building blocks; each takes and returns DataFrames."""
