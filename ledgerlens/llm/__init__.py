"""Text-corpus operators: scoring, counting, cleaning, de-duplicating and packing documents."""
