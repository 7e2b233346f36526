"""Table definitions, readers and writers for any Hadoop-compatible file system."""
