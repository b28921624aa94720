"""Table readers, loaders and export sinks."""
