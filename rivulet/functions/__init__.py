"""Column expressions shared by the operators: trimming, splitting, number parsing and rendering."""
