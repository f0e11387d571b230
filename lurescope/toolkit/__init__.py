"""Domain-independent DataFrame utilities for running jobs reliably at scale."""
