"""Data-quality reports on the feed, the topics and the lake."""
