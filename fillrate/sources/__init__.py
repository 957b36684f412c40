"""Reading the input tables and CSV extracts, and storing job outputs."""
