"""Customers who are probably registered twice, with typing errors in name or e-mail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import WHITE_SPACE
from shoplake.session import shared_dir

# One edit is allowed for every so many characters of the longer text.
CHARS_PER_EDIT = 5
# Names below this length are found through shortened forms, pairs with a longer
# one through hashed letter pairs.
LONG = 20
BANDS = 40


def _may_differ(a: Column, b: Column, edits: Column) -> Column:
    return edits * CHARS_PER_EDIT <= F.greatest(F.length(a), F.length(b))


def _shortened(names: DataFrame) -> DataFrame:
    """Add ``keys``: hashes of a short name with up to its allowed number of letters left out.

    Two texts that are ``k`` edits apart share all but ``k`` letters of the
    longer one in the same order, so leaving out the other letters makes them
    equal.  Letters are left out from left to right, so every choice of letters
    is made once.
    """

    def one_less(form: Column) -> Column:
        shorter = F.transform(
            F.sequence(form["at"], F.length(form["text"])),
            lambda i: F.struct(
                F.concat(F.substring(form["text"], F.lit(1), i - 1), F.substring(form["text"], i + 1, F.length(form["text"]))).alias("text"),
                i.alias("at"),
            ),
        )
        return F.when(form["at"] <= F.length(form["text"]), shorter).otherwise(F.slice(shorter, 1, 0))

    allowed = F.floor(F.length("name") / CHARS_PER_EDIT)
    names = names.withColumn("forms0", F.array(F.struct(F.col("name").alias("text"), F.lit(1).alias("at"))))
    most = (LONG - 1) // CHARS_PER_EDIT
    for n in range(most):
        source = F.when((allowed > n) & (F.length("name") < LONG), F.col(f"forms{n}")).otherwise(F.slice(f"forms{n}", 1, 0))
        names = names.withColumn(f"forms{n + 1}", F.flatten(F.transform(source, one_less)))
    every = F.concat(*[F.transform(f"forms{n}", lambda form: F.xxhash64(form["text"])) for n in range(most + 1)])
    return names.withColumn("keys", every).drop(*[f"forms{n}" for n in range(most + 1)])


def _hashed_pairs(name: Column) -> Column:
    """One key per band of three minimum hashes over the letter pairs of a long name."""
    pairs = F.transform(F.sequence(F.lit(1), F.length(name) - 1), lambda i: F.substring(name, i, F.lit(2)))

    def least(pairs: Column, band: Column, k: int) -> Column:
        return F.array_min(F.transform(pairs, lambda pair: F.xxhash64(pair, band, F.lit(k))))

    def keys(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(band, *[least(pairs, band, k) for k in range(3)]))

    # The outer array makes Spark work out the pairs once, not once per hash.
    return F.flatten(F.transform(F.array(pairs), keys))


def _sharing_a_key(keyed: DataFrame) -> DataFrame:
    """Every two different names with a common ``key`` whose lengths allow them to be alike, as columns ``_a`` and ``_b``.

    The keys outgrow the names many times over, so they are never broadcast.
    """
    a, b = (keyed.select("key", *[F.col(c).alias(f"{c}_{side}") for c in keyed.columns if c != "key"]) for side in "ab")
    lengths_fit = F.abs(F.col("length_a") - F.col("length_b")) * CHARS_PER_EDIT <= F.greatest("length_a", "length_b")
    return a.join(b.hint("merge"), "key").where((F.col("id_a") < F.col("id_b")) & lengths_fit)


def similar_short_names(names: DataFrame) -> DataFrame:
    """``id_a, id_b, name_edits`` of all names under 20 characters that are alike, each pair once; none is missed."""
    keyed = _shortened(names.where(F.col("length") < LONG)).select("id", "name", "length", F.explode(F.array_distinct("keys")).alias("key"))
    edits = F.levenshtein("name_a", "name_b")
    alike = _sharing_a_key(keyed.checkpoint()).where(_may_differ(F.col("name_a"), F.col("name_b"), edits))
    return alike.select("id_a", "id_b", edits.alias("name_edits")).distinct()


def likely_long_names(names: DataFrame) -> DataFrame:
    """``id_a, id_b`` of names that may be alike, the longer one of 20 characters or more, each pair once.

    Pairs with the most edits allowed are found with a chance of about 96 %,
    and closer pairs nearly always.  The texts are not compared yet: they can
    be very long, and e-mails and phones rule out most pairs much sooner.
    """
    reach = LONG - LONG // CHARS_PER_EDIT
    keyed = names.where(F.col("length") >= reach).select("id", "length", F.explode(F.array_distinct(_hashed_pairs(F.col("name")))).alias("key"))
    return _sharing_a_key(keyed.checkpoint()).where(F.greatest("length_a", "length_b") >= LONG).select("id_a", "id_b").distinct()


def fuzzy_customer_matches(customers: DataFrame) -> DataFrame:
    """Pairs of ``customers`` whose names are alike and whose e-mails are alike or phones equal.

    Texts are alike when they need at most one edit per five characters.  Names
    are compared in lower case with single spaces.  Each pair is returned once,
    as ``load_seq_a < load_seq_b, name_edits, email_edits, same_phone``.

    Different names are compared only once, however many customers bear them.
    """
    spark = customers.sparkSession
    shared_dir(spark)
    name = F.regexp_replace(F.lower("name"), f"{WHITE_SPACE}+", " ")
    rows = customers.select("load_seq", name.alias("name"), "email", "phone").where("name != ''").checkpoint()
    # Names are small but take long to compare, so they are spread over all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = rows.groupBy("name").agg(F.min("load_seq").alias("id"), F.count(F.lit(1)).alias("bearers"))
    names = names.withColumn("length", F.length("name")).repartition(tasks, "id").checkpoint()
    bearers = rows.join(names.select("name", "id").hint("merge"), "name").drop("name").checkpoint()
    email_edits = F.levenshtein("email_a", "email_b")
    emails_alike = (F.col("email_a") != "") & (F.col("email_b") != "") & _may_differ(F.col("email_a"), F.col("email_b"), email_edits)
    same_phone = F.coalesce(F.col("phone_a") == F.col("phone_b"), F.lit(False))

    def reached_alike(pairs: DataFrame) -> DataFrame:
        """The customers behind pairs of names, if their e-mails are alike or phones equal."""
        for side in "ab":
            pairs = pairs.join(bearers.select(*[F.col(c).alias(f"{c}_{side}") for c in bearers.columns]).hint("merge"), f"id_{side}")
        return pairs.where((F.col("id_a") != F.col("id_b")) | (F.col("load_seq_a") < F.col("load_seq_b"))).where(same_phone | emails_alike)

    same = names.where("bearers > 1").select(F.col("id").alias("id_a"), F.col("id").alias("id_b"), F.lit(0).alias("name_edits"))
    long = reached_alike(likely_long_names(names))
    for side in "ab":
        long = long.join(names.select(F.col("id").alias(f"id_{side}"), F.col("name").alias(f"name_{side}")).hint("merge"), f"id_{side}")
    long = long.withColumn("name_edits", F.levenshtein("name_a", "name_b"))
    long = long.where(_may_differ(F.col("name_a"), F.col("name_b"), F.col("name_edits"))).drop("name_a", "name_b")
    return (
        reached_alike(similar_short_names(names).unionByName(same))
        .unionByName(long)
        .select(
            F.least("load_seq_a", "load_seq_b").alias("load_seq_a"),
            F.greatest("load_seq_a", "load_seq_b").alias("load_seq_b"),
            "name_edits",
            email_edits.alias("email_edits"),
            same_phone.alias("same_phone"),
        )
    )
