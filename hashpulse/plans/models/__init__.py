"""Models trained on posts: sentiment, tag suggestions, forecasts and similarity."""
