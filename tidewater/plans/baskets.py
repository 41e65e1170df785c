"""Items that are put into carts together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans.keyed import cart_state
from tidewater.session import cut_lineage
from tidewater.sources.tables import read_table


def basket_rules(carts: DataFrame) -> DataFrame:
    """For every ordered pair of items in a common cart: carts, confidence and lift.

    ``carts`` holds the present fields of each cart (key, field); a field without a name is
    no item.  Each pair is counted in one order, combined before the shuffle, then mirrored.
    """
    held = cut_lineage(carts.where("field is not null").select("key", F.col("field").alias("item")).distinct())
    total = held.select("key").distinct().count()
    support = held.groupBy("item").agg(F.count("key").alias("n"))
    pairs = (held.join(held.withColumnRenamed("item", "other"), "key").where("item < other")
                 .groupBy("item", "other").agg(F.count("key").alias("carts")))
    pairs = (pairs.join(support.withColumnRenamed("n", "n_item"), "item")
                  .join(support.select(F.col("item").alias("other"), F.col("n").alias("n_other")), "other"))
    both = F.explode(F.array(F.struct("item", "other", "n_item", "n_other"),
                             F.struct(F.col("other").alias("item"), F.col("item").alias("other"),
                                      F.col("n_other").alias("n_item"), F.col("n_item").alias("n_other"))))
    return pairs.select("carts", both.alias("p")).select(
        "p.item", "p.other", "carts", (F.col("carts") / F.col("p.n_item")).alias("confidence"),
        (F.col("carts") * F.lit(float(total)) / (F.col("p.n_item") * F.col("p.n_other"))).alias("lift"))


def basket_rules_job(spark, root):
    return basket_rules(cart_state(read_table(spark, root, "commands")))
