"""Generic DataFrame transformations, independent of the sales domain."""
