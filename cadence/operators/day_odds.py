"""For every user a probability of each day of the month, and what follows from it: the date to upload, and buyers per area and day.

Users tend to buy again around the days of the month they have bought on before. How much likelier
a first purchase is so many days away from such a day is learnt from cohorts whose month is over,
as is how first purchases spread over the month. Both are tables of 31 numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import index_to_date, month_start
from ..functions.scoring import day_reward
from .cohorts import WINDOW_MONTHS, CohortRange
from .dataset import training_set
from .features import window_orders
from .labels import first_buy_labels
from .shop import ShopTables

DAYS = 31
#: Purchases that are taken for granted per day, and per distance: little data says little.
PRIOR_DAY, PRIOR_LIFT = 2.0, 20.0


def order_days(shop: ShopTables, cohorts: CohortRange) -> DataFrame:
    """``cohort, user_id, days``: the days of the month with an order in the window; at most 31."""
    return window_orders(shop, cohorts).groupBy("cohort", "user_id").agg(F.sort_array(F.collect_set(F.dayofmonth("o_date"))).alias("days"))


@dataclass
class DayOdds:
    """``share`` of first purchases per day 1..31, and ``lift`` by the distance 0..30 from a day with an earlier order."""

    share: list[float]
    lift: list[float]

    @classmethod
    def learnt(cls, shop: ShopTables, cohorts: CohortRange) -> DayOdds:
        """From the buyers in the label months of ``cohorts``."""
        buyers = order_days(shop, cohorts).join(first_buy_labels(shop, cohorts), ["cohort", "user_id"]).select("day", "days")
        pairs = buyers.select("day", F.explode("days").alias("before"), (1 / F.size("days")).alias("weight"))
        table = pairs.groupBy("day", "before").agg(F.sum("weight").alias("n")).collect()  # at most 31 x 31 rows
        total = sum(r.n for r in table)
        share, before, met = [PRIOR_DAY] * DAYS, [0.0] * DAYS, [0.0] * DAYS
        for r in table:
            share[r.day - 1] += r.n
            before[r.before - 1] += r.n
            met[abs(r.day - r.before)] += r.n
        share = [n / (total + PRIOR_DAY * DAYS) for n in share]
        # What the distances would be if earlier orders said nothing.
        expected = [sum(share[k] * before[d] for k in range(DAYS) for d in range(DAYS) if abs(k - d) == apart) for apart in range(DAYS)]
        return cls(share, [(a + PRIOR_LIFT) / (b + PRIOR_LIFT) for a, b in zip(met, expected)])

    def of(self, days: Column) -> Column:
        """31 probabilities that add up to 1, for a user with orders on ``days``."""
        share, lift = (F.array(*map(F.lit, numbers)) for numbers in (self.share, self.lift))
        raw = F.transform(share, lambda s, k: s * F.aggregate(days, F.lit(0.0), lambda sum_, d: sum_ + F.get(lift, F.abs(k + 1 - d))))
        total = F.aggregate(raw, F.lit(0.0), lambda a, b: a + b)
        return F.transform(raw, lambda p: p / total)


def expected_rewards(probabilities: Column) -> Column:
    """The expected reward of naming each of the days 1..31."""
    def reward(day: Column) -> Column:
        return F.aggregate(F.transform(probabilities, lambda p, k: p * day_reward(day, k + 1)), F.lit(0.0), lambda a, b: a + b)

    return F.transform(F.sequence(F.lit(1), F.lit(DAYS)), reward)


def best_days(shop: ShopTables, cohort: int, learn_from: CohortRange) -> DataFrame:
    """For each row of ``cohort`` the day with the highest expected reward, ``best_day``, the earliest of equal ones, and its date.

    Users who bought in the label month have their ``day``, all others 0. The odds are learnt from the
    cohorts ``learn_from``.
    """
    one = CohortRange(cohort, cohort)
    odds = DayOdds.learnt(shop, learn_from)
    rows = order_days(shop, one).join(first_buy_labels(shop, one).select("cohort", "user_id", "day"), ["cohort", "user_id"], "left")
    marked = rows.withColumn("day_probs", odds.of(F.col("days"))).withColumn("_rewards", expected_rewards(F.col("day_probs")))
    top = F.array_max("_rewards")
    best = F.array_position(F.transform("_rewards", lambda r: r >= top - 1e-9), True).cast("int")
    return marked.withColumn("best_day", best).select(
        "cohort", "user_id", "day_probs", "best_day", F.get("_rewards", F.col("best_day") - 1).alias("expected_reward"),
        F.date_add(month_start(F.col("cohort") + WINDOW_MONTHS), F.col("best_day") - 1).alias("pred_date"), F.coalesce("day", F.lit(0)).alias("day"))


def single_best_day(shop: ShopTables, cohorts: CohortRange) -> int:
    """The one day that would have earned most on all buyers of ``cohorts``."""
    counts = first_buy_labels(shop, cohorts).groupBy("day").count()
    days = [counts.agg(F.sum(F.col("count") * day_reward(F.lit(d), F.col("day")))).first()[0] or 0.0 for d in range(1, DAYS + 1)]
    return max(range(DAYS), key=lambda d: days[d]) + 1


#: Users are told apart by their number of orders in the window, up to this.
MOST_ORDERS = 5


def area_demand(shop: ShopTables, cohort: int, learn_from: CohortRange) -> DataFrame:
    """``o_area, date, users, expected, actual``: buyers per delivery area and day of the label month of ``cohort``, as forecast and as came.

    A user buys as often as users with as many orders did in the cohorts ``learn_from``, and on the
    days that their own orders suggest.
    """
    table = training_set(shop, CohortRange(learn_from.begin, cohort)).select(
        "cohort", "user_id", "o_area", F.least("purchase_times", F.lit(MOST_ORDERS)).alias("orders"), "buy", "day").checkpoint(eager=True)
    earlier = table.where(F.col("cohort").between(learn_from.begin, learn_from.end))
    rates = earlier.groupBy("orders").agg(F.avg("buy").alias("rate"))  # a row per number of orders
    mean = earlier.agg(F.avg("buy")).first()[0] or 0.0
    odds, one = DayOdds.learnt(shop, learn_from), CohortRange(cohort, cohort)
    users = (table.where(F.col("cohort") == cohort).join(F.broadcast(rates), "orders", "left").join(order_days(shop, one), ["cohort", "user_id"])
             .withColumn("rate", F.coalesce("rate", F.lit(mean))))
    first = F.lit(index_to_date(cohort + WINDOW_MONTHS))
    length = F.dayofmonth(F.last_day(first))
    within = F.slice(odds.of(F.col("days")), F.lit(1), length)
    total = F.aggregate(within, F.lit(0.0), lambda a, b: a + b)
    per_day = users.select("o_area", "rate", F.when(F.col("buy") == 1, F.col("day")).alias("bought"), total.alias("total"), F.posexplode(within).alias("at", "p"))
    return (per_day.groupBy("o_area", F.date_add(first, F.col("at")).alias("date"))
            .agg(F.count(F.lit(1)).alias("users"), F.sum(F.col("rate") * F.col("p") / F.col("total")).alias("expected"),
                 F.count_if(F.col("bought") == F.col("at") + 1).alias("actual")))
