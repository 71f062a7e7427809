"""I/O and storage: source files, versioned tables and shared scratch space."""
