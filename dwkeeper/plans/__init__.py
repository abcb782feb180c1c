"""End-to-end jobs: read the named tables from a folder, run operators, write results."""
