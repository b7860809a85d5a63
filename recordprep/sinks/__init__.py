"""Sinks: catalog tables, text reports and the run audit."""
