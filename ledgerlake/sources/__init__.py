"""Sources: catalog tables, stored-procedure results and raw files."""
