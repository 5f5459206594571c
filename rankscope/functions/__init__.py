"""Column functions: text cleaning, words and tokens, dates, JSON document values."""
