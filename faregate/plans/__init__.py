"""Jobs that read a folder of tables, chain operators and return a DataFrame."""
