"""Compositions of operators into the audit chain, full runs and ready-to-run jobs."""
