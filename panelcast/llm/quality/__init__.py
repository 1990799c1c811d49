"""Text quality filtering using heuristic rules, a classifier and a language model."""
