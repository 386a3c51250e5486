"""End-to-end jobs that chain a source, operators and sinks."""
