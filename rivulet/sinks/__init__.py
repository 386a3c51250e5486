"""Writers: labelled text, CSV, message topics, keyed tables and hashes."""
