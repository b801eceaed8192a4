"""Orders that wait in quarantine until their customer and product are known.

Three tables lie under one folder, each with a folder per load:

* ``orders``: the clean orders that the load admitted,
* ``replaced``: stored orders that gave way to an earlier row of the same id,
* ``waiting``: the raw rows whose keys are still unknown after the load.

A load reads what the load before left and only writes its own folders, the
waiting rows last.  A load that stopped on the way does not count yet, and
running any load again replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import keep_first
from shoplake.plans import cleaning
from shoplake.plans.cleaning import AS_OF, CLEAN_TABLES_SQL, as_of_literal


class AdmissionStore:
    """The stored tables of one folder, as of a given load."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.path = table_dir.rstrip("/")

    def _write(self, rows: DataFrame, name: str, load: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}/load={load}")

    def _read(self, name: str, load: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}/load={load}")

    def orders(self, upto: int) -> DataFrame | None:
        """The clean orders after load ``upto``, with the load that admitted each as ``admitted_in``."""
        if upto < 1:
            return None
        rows = replaced = None
        for load in range(1, upto + 1):
            own = self._read("orders", load).withColumn("admitted_in", F.lit(load))
            rows = own if rows is None else rows.unionByName(own)
            gone = self._read("replaced", load)
            replaced = gone if replaced is None else replaced.unionByName(gone)
        return rows.join(replaced, schemas.LOAD_SEQ, "left_anti")

    def waiting(self, load: int) -> DataFrame:
        """The raw order rows in quarantine after ``load``."""
        return self._read("waiting", load)

    def _store_load(self, load: int, incoming: DataFrame, known: DataFrame) -> None:
        """Write the tables of one load; ``known`` holds the ``incoming`` rows whose keys are known, cleaned."""
        first = keep_first(known, ["order_id"]).select(*schemas.ORDER_COLUMNS)
        stored = self.orders(load - 1)
        if stored is not None:
            held = stored.select("order_id", F.col(schemas.LOAD_SEQ).alias("stored_seq"))
            first = first.join(held, "order_id", "left").where(
                F.col("stored_seq").isNull() | (F.col(schemas.LOAD_SEQ) < F.col("stored_seq"))
            )
        self._write(first.select(*schemas.ORDER_COLUMNS), "orders", load)
        # Read back, so that the incoming rows are not cleaned a second time.
        admitted = self._read("orders", load)
        if stored is None:
            replaced = admitted.select(schemas.LOAD_SEQ).where(F.lit(False))
        else:
            replaced = stored.join(admitted.select("order_id"), "order_id", "left_semi").select(schemas.LOAD_SEQ)
        self._write(replaced, "replaced", load)
        self._write(incoming.join(known.select(schemas.LOAD_SEQ), schemas.LOAD_SEQ, "left_anti"), "waiting", load)

    def admit(
        self, load: int, new_orders: DataFrame | None, customers: DataFrame, products: DataFrame, as_of: dt.datetime = AS_OF
    ) -> DataFrame:
        """Run one load, numbered from 1: new raw rows and waiting ones join the table if their keys are known.

        Of several rows with one order id the one with the lowest ``load_seq``
        stays, also when a later row was stored before.  Returns the table.
        """
        incoming = [rows for rows in (new_orders, self.waiting(load - 1) if load > 1 else None) if rows is not None]
        incoming = incoming[0] if len(incoming) == 1 else incoming[0].unionByName(incoming[1])
        # Both the admitted and the waiting rows follow from the known ones, so the keys are checked once.
        known = cleaning.known_orders(incoming, as_of_literal(as_of), customers, products).persist(StorageLevel.DISK_ONLY)
        try:
            self._store_load(load, incoming, known)
        finally:
            known.unpersist()
        return self.orders(load)


_HALF_KEYS = {
    "customer": ("parsed_customers", "raw_customers", "email", "name"),
    "product": ("parsed_products", "raw_products", "product_id", "product_name"),
}
READMIT_ORDERS_SQL = CLEAN_TABLES_SQL + "".join(
    f""", early_{kind}s as (
  select {kind}_id from (select *, row_number() over (partition by {key} order by load_seq) as rn from {parsed}
    where {kind}_id is not null and {name} is not null and load_seq <= (select max(load_seq) / 2 from {raw}))
  where rn = 1)"""
    for kind, (parsed, raw, key, name) in _HALF_KEYS.items()
) + """
select *, case when customer_id in (select customer_id from early_customers)
  and product_id in (select product_id from early_products) then 1 else 2 end as admitted_in
from clean_orders"""
