"""End-to-end jobs that read input, run operators and reports, and write to an output folder."""
