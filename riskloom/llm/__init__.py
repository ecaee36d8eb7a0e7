"""Corpus operators: cleaning, classifying, de-duplicating and packing text for model training."""
