"""Writers of shareable files: per-site series, wide tables and partner exports."""
