"""Training-data operators: search, filter, deduplicate, encode, format and pack text corpora."""
