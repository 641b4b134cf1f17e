"""Document quality scoring with an ordinal regression model trained on ratings."""
