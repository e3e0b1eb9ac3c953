"""Extract advertised counts and raw company rows from fetched listing pages."""
