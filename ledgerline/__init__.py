"""ledgerline: a Spark warehouse for retail CRM and ERP extracts.

Raw extracts are loaded into typed bronze tables, cleansed into silver tables
and published as a gold star schema (customer and product dimensions and a
sales fact), with data-quality checks and sales reports on top.  Every step
is a DataFrame transformation built from Spark's own expressions, so the same
code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
