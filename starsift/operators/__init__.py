"""DataFrame-to-DataFrame transformations that do not read files or publish output."""
