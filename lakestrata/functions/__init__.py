"""Column functions: text trimming and folding, JSON line and page decoding."""
