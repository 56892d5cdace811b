"""Does the promotion after joining make members spend more?"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.lookup import bounded_broadcast
from orderlens.sources.schemas import LOOKUP_ROW_LIMITS

#: The promotion has the join date and the seven days after it; as many days before it are compared.
PROMO_DAYS = 8
DRAWS, SEED = 10_000, 1


def resampled_bounds(values: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """The middle 95% of the means of as many members, drawn again and again with replacement.

    Members with equal values are drawn together, so the work depends on the
    number of different values alone.
    """
    members, rng = counts.sum(), np.random.default_rng(SEED)
    means = np.concatenate([rng.multinomial(members, counts / members, DRAWS // 100) @ values / members for _ in range(100)])
    low, high = np.quantile(means, [0.025, 0.975])
    return float(low), float(high)


def promo_week_uplift(purchases: DataFrame, dishes: DataFrame, members: DataFrame) -> DataFrame:
    """Members' spend in the promotion and in the days before it, and the extra spend per member with a 95% interval.

    Only members count whose days all lie in the time that the purchases cover.
    """
    menu = bounded_broadcast(dishes.select("product_id", "price"), LOOKUP_ROW_LIMITS["dishes"])
    covered = purchases.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    joined = (members.where("join_date is not null").select("customer_id", "join_date").join(F.broadcast(covered))
              .where((F.date_sub("join_date", PROMO_DAYS) >= F.col("first")) & (F.date_add("join_date", PROMO_DAYS - 1) <= F.col("last")))
              .select("customer_id", "join_date"))
    spend = purchases.join(menu, "product_id").groupBy("customer_id", "order_date").agg(F.sum("price").alias("spent"))
    day = F.datediff("order_date", "join_date")

    def spent(low: int, high: int):
        return F.coalesce(F.sum(F.when(day.between(low, high), F.col("spent"))), F.lit(0)).cast("long")

    by_member = joined.join(spend, "customer_id", "left").groupBy("customer_id").agg(
        spent(-PROMO_DAYS, -1).alias("before"), spent(0, PROMO_DAYS - 1).alias("during"))
    alike = by_member.groupBy((F.col("during") - F.col("before")).alias("extra")).agg(
        F.count(F.lit(1)).alias("members"), F.sum("before").alias("before"), F.sum("during").alias("during"))
    nobody = purchases.sparkSession.createDataFrame([(0, 0, 0, 0)], alike.schema)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["members"] > 0].sort_values("extra")
        count, before, during = (int(rows[c].sum()) for c in ("members", "before", "during"))
        found = ((during - before) / count, *resampled_bounds(rows["extra"].to_numpy(), rows["members"].to_numpy())) if count else (None,) * 3
        return pd.DataFrame([(count, before, during, *found)], columns=["members", "spend_before", "spend_during", "uplift", "low", "high"])

    return alike.unionByName(nobody).groupBy().applyInPandas(
        compare, "members long, spend_before long, spend_during long, uplift double, low double, high double")
