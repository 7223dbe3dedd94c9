"""Curation rules for the six marts, implemented as DataFrame transformations without I/O."""
