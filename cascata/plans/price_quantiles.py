"""Price quantiles of daily sales deliveries, kept as small sketches that merge.

Quantiles of months cannot be computed from quantiles of days.  Each delivery day is therefore
stored as a sketch of its prices, and a month merges the sketches of its days without reading a
sale again.  When a day is delivered anew, only its own sketch is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.plans.sales import typed_sales
from cascata.session import fresh_folder
from cascata.sources.files import load_table
from cascata.sources.sinks import replace_partitions

QUANTILES = {"p10": 0.1, "p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}
# Size of a sketch: at 1000, a quantile's rank is off by about 0.3 % of the sales at most.
SKETCH_SIZE = 1000


def price_sketches(sales: DataFrame) -> DataFrame:
    """One sketch for each delivery day; sales without a valid price count for nothing."""
    priced = typed_sales(sales).filter(F.col("preco").isNotNull())
    return priced.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("sales"), F.kll_sketch_agg_double(F.col("preco").cast("double"), SKETCH_SIZE).alias("sketch")
    )


def monthly_quantiles(sketches: DataFrame) -> DataFrame:
    """Quantiles of each month, smallest price whose share of the sales reaches the quantile."""
    months = sketches.groupBy(F.trunc("snapshot_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("sales").alias("sales"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(q).cast("double")).alias(name) for name, q in QUANTILES.items()]
    return months.select("month", "days", "sales", *values)


def update_price_quantiles(spark: SparkSession, sales: DataFrame, table: str) -> DataFrame:
    """Store the sketches of the delivered days at ``table`` and return the quantiles of all months."""
    sketches = price_sketches(sales)
    replace_partitions(sketches, table, "snapshot_date")
    return monthly_quantiles(spark.read.schema(sketches.schema).parquet(table))


def sales_price_quantiles_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return update_price_quantiles(spark, load_table(spark, root, "sales_daily"), table or fresh_folder(spark, "price_sketches"))
