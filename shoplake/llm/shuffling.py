"""Global shuffle of a table into shards in two passes over external storage.

The first pass scatters rows uniformly, by a seeded hash, into buckets small
enough for one task's memory.  The second pass gives each bucket a
Fisher-Yates shuffle, which makes the concatenation of all buckets a uniform
shuffle of the table, and writes it.  Shards are equal runs of that order:
their row counts differ by one at most.

A bucket is put in a fixed order before it is shuffled, so a repeated task
writes the same rows to the same places.  Repeated rows are told apart only by
a number that spreads them over buckets; which copy gets which number makes
no difference to the output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import stage


def shuffle_into_shards(
    records: DataFrame, shards: int = 16, seed: int = 5, bucket_bytes: int = 32 << 20, size_column: str = "text"
) -> DataFrame:
    """``records`` in shuffled order with ``shard`` and ``slot``, written and read back.

    ``bucket_bytes`` bounds the text of one bucket.  The driver holds one
    count per bucket, eight bytes for each ``bucket_bytes`` of input.
    """
    columns = [c for c in records.columns if c not in ("shard", "slot")]
    records = records.select(*columns)
    size = F.coalesce(F.octet_length(size_column), F.lit(0)) + 64
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-int(total) // bucket_bytes))
    place = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    # Equal rows hash alike: their part of the table is spread by a row number.
    spread = F.xxhash64(place, F.monotonically_increasing_id())
    repeated = (
        records.select(place.alias("_place"), size.alias("_size"))
        .groupBy("_place")
        .agg(F.sum("_size").alias("_size"), F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) & (F.col("_size") * 8 > bucket_bytes))
        .select("_place")
    )
    # At most eight per bucket, since their sizes add up to the table's at most.
    hot = [r[0] for r in repeated.collect()]
    if hot:
        records = stage(records, "shuffle-input")  # fixes row numbers for repeated tasks
        place = F.when(place.isin(hot), spread).otherwise(place)
    keyed = records.withColumn("_bucket", F.pmod(place, F.lit(buckets)).cast("int"))
    counts = np.zeros(buckets + 1, dtype=np.int64)
    for row in keyed.groupBy("_bucket").count().toLocalIterator():
        counts[row["_bucket"] + 1] = row["count"]
    starts = np.cumsum(counts)
    rows = int(starts[-1])
    ends = np.array([rows * (s + 1) // shards for s in range(shards)])

    def shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        for bucket in pc.unique(table["_bucket"]).to_pylist():
            own = table.filter(pc.equal(table["_bucket"], bucket)).sort_by([("_order", "ascending")])
            order = np.random.default_rng((seed, bucket)).permutation(own.num_rows)
            position = np.arange(own.num_rows) + starts[bucket]
            shard = np.searchsorted(ends, position, side="right")
            slot = position - np.where(shard > 0, ends[shard - 1], 0)
            out = own.drop_columns(["_bucket", "_order"]).take(pa.array(order))
            out = out.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))
            yield from out.to_batches(max_chunksize=4096)

    schema = T.StructType([*records.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    scattered = keyed.withColumn("_order", F.xxhash64(F.lit(seed + 1), *columns)).repartitionById(buckets, F.col("_bucket"))
    return stage(scattered.mapInArrow(shuffled, schema), "shuffled")
