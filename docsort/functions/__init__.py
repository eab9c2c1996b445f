"""Column functions: text normalisation, tokens, n-grams, file names, hashes, scores."""
