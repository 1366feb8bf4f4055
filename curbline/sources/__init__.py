"""Storage access layer. Paths are URIs on any file system that Spark supports."""
