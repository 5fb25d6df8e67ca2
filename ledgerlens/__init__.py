"""Finance analytics for an order-and-delivery shop, written as Spark DataFrame jobs.

The package turns four raw tables (orders, user actions, courier actions, the
product catalogue) plus two parameter tables (VAT rates, monthly tariffs) into
revenue, unit-economics, tax, cost and gross-profit reports.  Every operator is
a lazy ``DataFrame -> DataFrame`` transformation; only the publishing, loading,
merging and streaming jobs trigger Spark actions.
"""

from ledgerlens.rules import Rules

__all__ = ["Rules"]
