"""Read input tables and files, and publish outputs atomically."""
