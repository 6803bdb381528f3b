"""DataFrame transformations, independent of storage locations and file formats."""
