"""Column expressions for timestamp arithmetic, speeds and levels, and wire and storage formats."""
