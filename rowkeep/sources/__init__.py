"""Data sources: landing folders, delimited files, workbooks and databases."""
