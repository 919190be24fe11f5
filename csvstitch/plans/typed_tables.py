"""Tables with typed columns, from records whose values are all text.

Types are found from all values: one aggregation counts, for each column, how many
values fit each type. A column takes the type that most fit, if nearly all do.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_whitespace
from ..session import fresh_dir
from .sizing import join_checked

INTEGER = r"^-?(0|[1-9][0-9]*)\z"
DECIMAL = r"^-?(0|[1-9][0-9]{0,19})(\.[0-9]{1,18})?\z"
# There is no year 0.
DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# In order of preference, where as many values fit one as another.
TYPES = ["BIGINT", "DECIMAL(38,18)", "DATE", "TIMESTAMP"]
STRING = "STRING"
# Percentage of a column's values that must fit its type.
FITTING = 95
TABLES_AT_ONCE = 8

# Files a task keeps open while it deals records out to feeds, and the bytes each of them gathers at a time.
OPEN_FILES = 32
OPEN_FILE_BYTES = 8 * 1024 * 1024
MAX_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def as_type(value: Column, kind: str) -> Column:
    """The text as a value of one of ``TYPES``, null if it does not fit; white space around it does not count."""
    text = strip_whitespace(value)
    pattern = {"BIGINT": INTEGER, "DECIMAL(38,18)": DECIMAL, "DATE": DATE, "TIMESTAMP": TIMESTAMP}[kind]
    # Times are in UTC, whatever the session's zone is.
    return F.when(text.rlike(pattern), (F.concat(text, F.lit("Z")) if kind == "TIMESTAMP" else text).try_cast(kind))


def is_blank(value: Column) -> Column:
    return F.coalesce(strip_whitespace(value) == "", F.lit(True))


def all_fit(values: Column, types: Column) -> Column:
    """Whether each value is blank or fits the type at its place."""
    fits = lambda value, kind: F.coalesce(*[F.when(kind == t, as_type(value, t).isNotNull()) for t in TYPES], F.lit(True))
    return F.forall(F.zip_with(values, types, lambda value, kind: is_blank(value) | fits(value, kind)), lambda fit: fit)


def column_types(records: DataFrame) -> DataFrame:
    """``feed_id, position, type, records, blanks, misfits`` of every column, from rows ``feed_id, values``."""
    cells = records.select("feed_id", F.posexplode("values").alias("place", "value"))
    fits = [F.count(as_type(F.col("value"), kind)).alias(f"fit_{n}") for n, kind in enumerate(TYPES)]
    counts = cells.groupBy("feed_id", "place").agg(F.count("*").alias("records"), F.count_if(is_blank(F.col("value"))).alias("blanks"), *fits)
    filled, most = F.col("records") - F.col("blanks"), F.greatest(*[F.col(f"fit_{n}") for n in range(len(TYPES))])
    best = F.coalesce(*[F.when(F.col(f"fit_{n}") == most, kind) for n, kind in enumerate(TYPES)])
    typed = (filled > 0) & (most * 100 >= filled * FITTING)
    return counts.select(
        "feed_id", (F.col("place") + 1).alias("position"), F.when(typed, best).otherwise(STRING).alias("type"),
        "records", "blanks", F.when(typed, filled - most).otherwise(0).alias("misfits"),
    )


def write_by_feed(records: DataFrame, path: str) -> None:
    """Write records to a folder for each ``feed_id`` as they come, without sorting them first.

    Records take many times the room of the stored objects they come from, so a sort
    would spill. A task that meets more than ``OPEN_FILES`` feeds sorts what is left.
    """
    conf = records.sparkSession.conf
    before = conf.get(MAX_OPEN_FILES)
    conf.set(MAX_OPEN_FILES, str(OPEN_FILES))
    try:
        records.write.partitionBy("feed_id").option("parquet.block.size", OPEN_FILE_BYTES).parquet(path)
    finally:
        conf.set(MAX_OPEN_FILES, before)


def load_typed(spark: SparkSession, records: DataFrame, feeds: DataFrame, out_root: str) -> DataFrame:
    """Write each feed's records as a table with typed columns, and return what was found about every column.

    ``records`` has ``feed_id, bucket, name, record, values``, and ``feeds`` has ``feed_id,
    column_names``. Tables go to ``<out_root>/tables/feed_id=<id>``. Records with a value
    that does not fit its column's type go to ``<out_root>/misfits`` instead, as
    they were read. Blank values become null. ``out_root`` must be new.
    """
    staged = f"{fresh_dir(spark, 'records')}/records"
    write_by_feed(records.select("feed_id", "bucket", "name", "record", "values"), staged)
    records = spark.read.schema(records.select("bucket", "name", "record", "values", "feed_id").schema).parquet(staged)
    column_types(records).write.parquet(f"{out_root}/columns")
    found = spark.read.parquet(f"{out_root}/columns")

    # One row for each feed with records: what the tables' schemas need.
    kinds = found.groupBy("feed_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("position", "type"))), lambda c: c["type"]).alias("types"))
    join_checked(records, kinds, ["feed_id"]).where(~all_fit(F.col("values"), F.col("types"))).select("feed_id", "bucket", "name", "record", "values").write.parquet(f"{out_root}/misfits")

    def write_table(feed) -> None:
        names = [name.strip().lower() for name in feed.column_names]
        columns = []
        for n, (name, kind) in enumerate(zip(feed.column_names, feed.types)):
            value = F.col("values")[n]
            typed = value if kind == STRING else as_type(value, kind)
            columns.append(F.when(~is_blank(value), typed).alias(name if names.count(names[n]) == 1 else f"{name}_{n + 1}"))
        fitting = records.where((F.col("feed_id") == feed.feed_id) & all_fit(F.col("values"), F.lit(feed.types)))
        fitting.select(*columns).write.parquet(f"{out_root}/tables/feed_id={feed.feed_id}")

    catalogue = feeds.select("feed_id", "column_names").join(kinds, "feed_id").collect()
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(write_table), catalogue))
    named = feeds.select("feed_id", F.posexplode("column_names").alias("place", "column_name")).withColumn("position", F.col("place") + 1)
    return found.join(named, ["feed_id", "position"]).select("feed_id", "position", "column_name", "type", "records", "blanks", "misfits")
