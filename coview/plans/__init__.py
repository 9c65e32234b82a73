"""Multi-step jobs that read inputs, write tables and commit snapshots."""
