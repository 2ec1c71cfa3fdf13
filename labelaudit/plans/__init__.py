"""Query jobs over a data folder: one function per published query."""
