"""Search-ranking analytics on Spark: crawl assembly, feature tables, an append-only
feature history, boosted-tree position models and study leaderboards."""
