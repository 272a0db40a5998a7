"""Table loading and the reader for downloaded logger files."""
