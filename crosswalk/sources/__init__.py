"""Reading the input tables with declared schemas and writing the typed output tables."""
