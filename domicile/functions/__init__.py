"""Column expressions for address types, text normalization, dates and conditions."""
