"""What is usual for a customer: amounts far above it, and merchant categories that would fit it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import CUSTOMER_KEY
from ledgerlens.operators.ranking import keyed_quantiles
from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_table, write_table

#: Amounts count as equal to a limit within this part of it, as the limit comes from logarithms.
ROUNDING = 1e-12

#: Scores of categories that one task holds at a time.
SCORES_A_TASK = 500_000


def unusual_amounts(txn: DataFrame, reach: float = 1.5) -> DataFrame:
    """The rows whose amount lies far above the customer's usual ones, with `typical_amount` and `limit_amount`.

    Amounts are judged on a log scale, as they are heavy-tailed: the limit lies `reach`
    times the distance between the customer's quartiles above the upper one. Only rows with a
    customer and a finite amount above 0 take part. The typical amount is the median.
    `txn` is read twice, so it should be a stored table.
    """
    kept = txn.where(F.col(CUSTOMER_KEY).isNotNull() & (F.col("amount") > 0) & (F.col("amount") < float("inf")))
    usual = keyed_quantiles(kept, CUSTOMER_KEY, "amount", {"lower": 0.25, "middle": 0.5, "upper": 0.75})
    log = lambda q: F.log10(F.col(q)["low"]) + F.col(q)["part"] * (F.log10(F.col(q)["high"]) - F.log10(F.col(q)["low"]))
    usual = usual.select(
        CUSTOMER_KEY,
        ((F.col("middle")["low"] + F.col("middle")["high"]) / 2).alias("typical_amount"),
        F.pow(F.lit(10.0), log("upper") + reach * (log("upper") - log("lower"))).alias("limit_amount"),
    )
    return kept.join(usual, CUSTOMER_KEY).where(F.col("amount") > F.col("limit_amount") * (1 + ROUNDING))


def suggested_categories(txn: DataFrame, top: int = 5, category: str = "merchant_category") -> DataFrame:
    """For each customer, the `top` categories not used so far that customers with similar habits use.

    Two categories are as similar as the customers using both are many, divided by the
    geometric mean of those using each. An unused category scores its mean similarity to all
    that the customer uses. Equal scores go in the order of the names. Customers with
    the same categories share one row until the end, so the work grows with the number
    of different habits. Rows without customer or category don't count.
    """
    used = txn.where(F.col(CUSTOMER_KEY).isNotNull() & F.col(category).isNotNull())
    out = work_path(txn.sparkSession, "habits")
    write_table(used.groupBy(CUSTOMER_KEY).agg(F.array_sort(F.collect_set(category)).alias("habit")), out)
    customers = read_table(txn.sparkSession, out)
    # A habit goes by the smallest of its customers' ids.
    write_table(customers.groupBy("habit").agg(F.min(CUSTOMER_KEY).alias("id"), F.count(F.lit(1)).alias("people")), out + "_shared")
    habits = read_table(txn.sparkSession, out + "_shared")
    # Each pair of categories within a habit; summed up in every task before it moves.
    both = habits.select("people", "habit", F.explode("habit").alias("a")).select("people", "a", F.explode("habit").alias("b"))
    write_table(both.groupBy("a", "b").agg(F.sum("people").alias("n")), out + "_pairs")
    both = read_table(txn.sparkSession, out + "_pairs")
    users = lambda side: both.where("a = b").select(F.col("a").alias(side), F.col("n").alias(f"users_{side}"))
    alike = both.join(users("a"), "a").join(users("b"), "b")
    alike = alike.select("a", "b", (F.col("n") / F.sqrt(F.col("users_a") * F.col("users_b"))).alias("similarity"))
    # A habit's scores are summed up and ranked in the task that its categories are dealt to; only the best leave it.
    tasks = 1 + habits.count() * both.where("a = b").count() // SCORES_A_TASK
    used = habits.select("id", "habit").repartition(tasks, "id").select("id", F.size("habit").alias("size"), F.explode("habit").alias("a"))
    scores = used.join(F.broadcast(alike), "a").groupBy("id", "b").agg(
        F.round(F.sum("similarity") / F.max("size"), 6).alias("score"), F.max(F.col("a") == F.col("b")).alias("known")
    )
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "b"))  # a row per category
    best = scores.where(~F.col("known") & (F.col("score") > 0)).withColumn("suggestion_rank", place).where(F.col("suggestion_rank") <= top)
    best = best.groupBy("id").agg(F.collect_list(F.struct("suggestion_rank", F.col("b").alias(category), "score")).alias("best"))
    return customers.join(habits.join(best, "id").select("habit", "best"), "habit").select(CUSTOMER_KEY, F.inline("best"))
