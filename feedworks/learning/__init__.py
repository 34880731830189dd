"""Machine learning jobs trained on the feeds. Each stores its results and evaluation metrics."""
