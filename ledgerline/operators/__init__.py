"""DataFrame -> DataFrame building blocks of the audit: line steps, keyed steps, dimensions, facts, QA."""
