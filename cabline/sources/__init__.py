"""Reading and writing tables, layers and message topics."""
