"""Procurement-marketplace analytics on Spark.

Every report and change job is a function from DataFrames to DataFrames that
works on whole tables: supplier, expert and tender search; RFQ, quote, award
and invoice figures; local-content and profile-completeness scores; batch
and streaming application of the site's logged change requests; and
data-quality and retention policies.
"""

__version__ = "0.1.0"
