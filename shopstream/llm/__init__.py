"""Training-data operators: deduplication, decontamination, quality, mixing, tokens, search, scoring."""
