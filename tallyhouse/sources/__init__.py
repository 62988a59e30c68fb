"""Read and write Parquet tables on any Hadoop-compatible file system."""
