"""shoplake: a Spark-native cleaning and analytics engine for online-shop data.

The package turns raw customer, product and order exports into a typed,
deduplicated star schema with valid foreign keys, reports on revenue, trends,
products, customers, order status and payments, generates reproducible
stand-in tables at any size, and ingests an order feed with Structured
Streaming.  Everything is expressed with built-in DataFrame operations so
that Catalyst plans it and the work spreads over the cluster.

Sub-packages:

* ``functions``  -- ``Column -> Column`` parsers and normalisers.
* ``sources``    -- readers for the raw exports and writers for outputs.
* ``operators``  -- reusable ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- the cleaning jobs, reports and batch pipelines.
* ``streaming``  -- the incremental order feed jobs.
"""

__version__ = "0.1.0"
