"""Column builders: every scalar rule of the pipeline as a native Spark expression."""
