"""File readers and writers. Paths are passed in and may be on any file system Spark supports."""
