"""Readers and writers: the lab feed, the case sheet, dimensions, sheet exports and published tables."""
