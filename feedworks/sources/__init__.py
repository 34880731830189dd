"""Read feeds and write tables at any URI supported by Spark's file systems."""
