"""Training-data operators: extraction, near duplicates, archives, licences, packing, mixing, tokens, quality, search."""
