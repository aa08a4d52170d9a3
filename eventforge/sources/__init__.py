"""Sources: the parquet tables a job reads, the topic, ticks and landed files."""
