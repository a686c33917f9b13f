"""End-to-end jobs: each reads a data folder and returns (or writes) a result table."""
