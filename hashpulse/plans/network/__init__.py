"""Graph analysis of hashtags, linked by co-occurrence in posts."""
