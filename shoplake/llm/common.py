"""Helpers shared by the training-data operators.

``bind`` names an intermediate value inside a column expression, ``stage``
cuts a plan at a table written to the session's shared folder, and
``bounded_sample`` picks a reproducible, size-bounded set of labelled rows to
fit a classifier on.  ``byte_chunks`` keeps numpy work on long texts within a
fixed amount of memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import prepare_session, run_dir

# A word is a run of anything but a space and the five ASCII control characters
# tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a source folder."""
    prepare_session(spark)
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Catalyst may inline a column wherever it is used.  Inside a lambda that
    would repeat the work for every array element; a lambda variable holds the
    computed value instead.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Array of the words of ``text``; empty for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP_PATTERN), lambda w: w != "")


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    The written table replaces the frame's lineage, so a lost executor never
    repeats the work above it, and values drawn in a task are fixed for good.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def bounded_sample(keys: DataFrame, label: str, order: Column, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of ``keys`` for each value of ``label``.

    Rows with the smallest ``order`` are taken.  Each task first cuts its own
    rows, so a label held by most rows moves little data.
    """
    from pyspark.sql import Window

    ranked = keys.withColumn("_rank", F.row_number().over(Window.partitionBy(label).orderBy(order)))
    return ranked.where(F.col("_rank") <= per_label).drop("_rank")


def byte_chunks(texts: Sequence[str | None], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges ``(start, end)`` of ``texts`` of about ``limit`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


# Keys of this many rows take some tens of megabytes on each executor.
BROADCAST_ROWS = 1_000_000


def keep_listed(frame: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``frame`` whose ``column`` is among ``keys``, a stored table.

    ``keys`` is counted first: a short list is sent to all executors, which
    saves shuffling the texts of ``frame``; a long one is joined by shuffle.
    """
    listed = keys.select(column).distinct()
    if keys.count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)
    return frame.join(listed, column, "left_semi")
