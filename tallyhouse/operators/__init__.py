"""Generic DataFrame transformations, independent of any particular table."""
