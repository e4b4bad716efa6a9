"""Panel operators: building the daily panel, fills, windows, splits, profiles and scoring."""
