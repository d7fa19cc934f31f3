"""tidemark: XML message and file ingestion, and its reports, on Spark DataFrames and Structured Streaming."""
