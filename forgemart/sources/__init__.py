"""Data sources and sinks: input directories, the landing area and the warehouse."""
