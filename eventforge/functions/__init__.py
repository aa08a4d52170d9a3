"""Column-level functions: JSON decode and encode, event time, window
lengths, output paths, seeded draws, samplers and great-circle distance."""
