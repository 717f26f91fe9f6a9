"""Sources: the stored booking tables, raw CSV files and export lines."""
