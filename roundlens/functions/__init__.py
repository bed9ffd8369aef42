"""Column expressions: side names, site codes, round clock and flags."""
