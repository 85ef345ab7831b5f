"""Jobs: each reads the layer tables from a folder and returns a DataFrame."""
