"""Models: DataFrame-to-DataFrame functions for each published result."""
