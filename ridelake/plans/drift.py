"""Changes of the upstream feed, load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import missing_to_null
from ..layout import FEED_COLUMNS


def feed_drift_by_load(stage: DataFrame) -> DataFrame:
    """Per load and feed column: the share of missing values, the same share over all earlier
    loads (NULL for the first), and how many distinct values no earlier load holds.

    Values compare as exact text. Missing-value tokens and empty text count as missing.
    """
    values = stage.select("load_id", *[missing_to_null(c).alias(c) for c in FEED_COLUMNS])
    filled = values.groupBy("load_id").agg(F.count("*").alias("rows"), *[F.count(c).alias(c) for c in FEED_COLUMNS])
    counts = (filled.unpivot(["load_id", "rows"], FEED_COLUMNS, "column_name", "filled")
              .withColumn("missing", F.col("rows") - F.col("filled")))
    earlier = Window.partitionBy("column_name").orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    first_loads = (values.unpivot(["load_id"], FEED_COLUMNS, "column_name", "value").where("value is not null")
                   .groupBy("column_name", "value").agg(F.min("load_id").alias("load_id"))
                   .groupBy("load_id", "column_name").agg(F.count("*").alias("new_values")))
    return (counts.select("load_id", "column_name", (F.col("missing") / F.col("rows")).alias("missing_share"),
                          (F.sum("missing").over(earlier) / F.sum("rows").over(earlier))
                          .alias("earlier_missing_share"))
            .join(first_loads, ["load_id", "column_name"], "left")
            .withColumn("new_values", F.coalesce("new_values", F.lit(0).cast("long"))))
