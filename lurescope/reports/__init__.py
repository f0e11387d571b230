"""Report tables for analysts and dashboards, derived from scored posts."""
