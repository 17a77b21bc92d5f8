"""Ready-made queries: each takes (spark, folder) where `folder` holds the stored
tables as `<name>.parquet`, and returns a lazy DataFrame (jobs that must write first
run their writes and return a frame over what they wrote)."""
