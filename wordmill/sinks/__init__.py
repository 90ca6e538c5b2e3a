"""Writers: tables, files and the keyed store."""
