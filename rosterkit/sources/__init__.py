"""Reading and writing employee tables."""
