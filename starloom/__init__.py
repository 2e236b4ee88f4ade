"""starloom: marketplace sales records woven into a star schema with PySpark.

Landed API records of two marketplaces (Mercado Livre as channel 1, Shopee as
channel 2) are turned into customers, products, listings, sales orders, order
items, a long fee ledger, daily campaign metrics and monthly operating costs,
per store, with repeatable incremental loads in batch or Structured Streaming.

Layout:

* ``functions``  -- ``Column -> Column`` helpers (SKU normalisation, widths, dates).
* ``sources``    -- readers of the landed tables with explicit schemas.
* ``operators``  -- ``DataFrame -> DataFrame`` transformations.
* ``plans``      -- end-to-end jobs taking ``(spark, tables_dir)``.
* ``streaming``  -- restartable micro-batch loads.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
