"""End-to-end batch jobs that compose operators, write output tables and report run metrics."""
