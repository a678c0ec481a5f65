"""Read-only analyses of sources, state and runs, for data stewards and analysts."""
