"""shoplens: e-commerce analytics models on Apache Spark.

Turns raw shop tables (accounts, order headers, order lines, the product
catalogue and the clickstream) into analysis-ready tables: cleansed staging
tables, customer and product dimensions, order and daily-revenue facts,
cohort, product and executive reports, type-2 product history, incremental
refreshes, streaming jobs and data-quality checks.

Every model is a plain function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans the whole chain at once.
"""

from shoplens.config import RunConfig

__all__ = ["RunConfig"]
