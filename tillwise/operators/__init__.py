"""Analysis logic as DataFrame transformations, independent of paths and table names."""
