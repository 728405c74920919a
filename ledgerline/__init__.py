"""ledgerline: audit raw retail sales exports into analysis-ready tables on Spark.

Raw invoice lines are quarantined, normalized, deduplicated, classified by
business rules and paired for same-day cancellations; from the audited layer
the library builds a star schema (line facts, a daily rollup, product,
customer, date, country and category dimensions) and data-quality tables.
"""

__version__ = "0.1.0"
