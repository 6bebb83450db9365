"""Models trained on ratings and reviews, for scoring new rows or analyzing existing data."""
