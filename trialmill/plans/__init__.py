"""End-to-end jobs that compose operators with their inputs, outputs and quarantine lists."""
