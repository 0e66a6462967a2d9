"""Read review data and write job outputs."""
