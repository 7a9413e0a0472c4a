"""Structured Streaming jobs: landing-driven snapshots, run counts and run-by-run diffs."""
