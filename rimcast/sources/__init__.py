"""I/O for input tables, saved pages, output tables, CSV exports and downloads."""
