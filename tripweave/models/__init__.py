"""Models trained on the feed with Spark ML."""
