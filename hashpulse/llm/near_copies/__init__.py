"""Near-duplicate detection by exact Jaccard self-join on word shingles with count-vector R-trees."""
