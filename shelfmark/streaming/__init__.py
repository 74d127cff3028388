"""Running the full refresh when new raw files arrive."""
