"""Job entry points. Each job reads its input paths, publishes one release under `output`, and returns it."""
