"""How many different users, products and visits a growing click log has reached, day by day.

Each batch of events is summed up once, as one sketch per day and column, and saved.
Sketches of the same values merge without counting them twice, so totals to date need
only the sketches, never the earlier events. A late event belongs to the day on which
it happened, whatever batch brings it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprec.sources import tables
from shoprec.sources.written import finished_write, folder_names, sub, write_once
from shoprec.workspace import resolve_out_dir

COLUMNS = ("user_id", "product_id", "session_id")

#: Log2 of a sketch's registers. With 2^14 of them, estimates are off by 0.8% on average, and a sketch takes 16 KB at most.
PRECISION = 14

_SKETCHES = "day date, column_name string, sketch binary"


def add_events(events: DataFrame, folder: str, batch: str) -> None:
    """Save the sketches of one batch of events, unless `batch` has been added before."""
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in COLUMNS]))
    seen = events.select(F.to_date("timestamp").alias("day"), value.alias("seen")).select("day", "seen.*")
    sketches = seen.groupBy("day", "column_name").agg(F.hll_sketch_agg("value", PRECISION).alias("sketch"))
    write_once(sketches, sub(folder, batch))


def reach_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """(day, column_name, in_day, to_date) from the saved sketches of all batches."""
    finished = [finished_write(spark, sub(folder, name)) for name in folder_names(spark, folder)]
    finished = [path for path in finished if path]
    saved = spark.read.schema(_SKETCHES).parquet(*finished) if finished else spark.createDataFrame([], _SKETCHES)
    days = saved.groupBy("day", "column_name").agg(F.hll_union_agg("sketch").alias("sketch"))
    so_far = Window.partitionBy("column_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def estimate(sketch):
        return F.hll_sketch_estimate(sketch).cast("double")

    return days.withColumn("all", F.hll_union_agg("sketch").over(so_far)).select(
        "day", "column_name", estimate(F.col("sketch")).alias("in_day"), estimate(F.col("all")).alias("to_date")
    )


def daily_reach(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch: str = "all") -> DataFrame:
    """Add the events of `data_dir` as one batch to the summaries in `out_dir`, and report all days so far."""
    folder = sub(resolve_out_dir(spark, "daily_reach", out_dir), "sketches")
    add_events(tables.read_events(spark, data_dir), folder, batch)
    return reach_to_date(spark, folder)
