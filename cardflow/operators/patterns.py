"""Patterns in card use: bursts, use in several states, purchases that follow each other, lasting changes of level."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import event_date, year_month_of

BURST_COLUMNS = ["CREDIT_CARD_NO", "EVENT_DATE", "TRANSACTION_ID", "BRANCH_CODE"]


def with_run_of_days(uses: DataFrame) -> DataFrame:
    """Card uses with FIRST_DATE, LAST_DATE and number of USES of the unbroken run of days that each lies in.

    The runs come from the distinct days of each card, and uses join them on
    card and day, so that a much used card is spread over its days.
    """
    in_time = Window.partitionBy("CREDIT_CARD_NO").orderBy("EVENT_DATE")
    in_run = Window.partitionBy("CREDIT_CARD_NO", "FIRST_DATE")
    starts = F.coalesce(F.datediff("EVENT_DATE", F.lag("EVENT_DATE").over(in_time)) > 1, F.lit(True))
    days = (
        uses.groupBy("CREDIT_CARD_NO", "EVENT_DATE").agg(F.count(F.lit(1)).alias("USES"))
        .withColumn("START", F.when(starts, F.col("EVENT_DATE")))
        .withColumn("FIRST_DATE", F.last("START", ignorenulls=True).over(in_time))
        .withColumns({"LAST_DATE": F.max("EVENT_DATE").over(in_run), "USES": F.sum("USES").over(in_run)})
    )
    return uses.join(days.drop("START"), ["CREDIT_CARD_NO", "EVENT_DATE"])


def card_bursts(in_runs: DataFrame, min_txns: int = 5) -> DataFrame:
    """The runs of :func:`with_run_of_days` with at least ``min_txns`` different transactions.

    Most runs have fewer uses than that and are left out before transactions are told apart.
    """
    counted = in_runs.where(F.col("USES") >= min_txns).groupBy("CREDIT_CARD_NO", "FIRST_DATE", "LAST_DATE").agg(
        F.count_distinct("TRANSACTION_ID").alias("TXN_COUNT"), F.count_distinct("BRANCH_CODE").alias("BRANCHES")
    )
    return counted.where(F.col("TXN_COUNT") >= min_txns)


def branch_states(branches: DataFrame) -> DataFrame:
    """The state of each branch code: upper case, the smallest if a code has several; codes without one are left out."""
    state = F.upper(F.trim("BRANCH_STATE"))
    return branches.where(F.length(state) > 0).groupBy("BRANCH_CODE").agg(F.min(state).alias("STATE"))


def cards_in_two_states(uses: DataFrame) -> DataFrame:
    """Cards used in at least two states on one day, from their uses with day and STATE."""
    days = uses.groupBy("CREDIT_CARD_NO", "EVENT_DATE").agg(
        F.array_sort(F.collect_set("STATE")).alias("STATES"), F.array_sort(F.collect_set("TRANSACTION_ID")).alias("TRANSACTION_IDS")
    )
    return days.where((F.size("STATES") > 1) & (F.size("TRANSACTION_IDS") > 1))


def frequent_type_sequences(card_txns: DataFrame, max_days: int = 7, max_length: int = 3, min_share: float = 0.01) -> DataFrame:
    """Sequences of transaction types that at least ``min_share`` of all cards show within ``max_days``.

    Each type of a sequence comes on a later day than the one before.  Sequences
    grow by one type a round, and only frequent ones grow, as a longer one is
    never more frequent.  Of a card's ways to show a sequence from one day on, the
    one that ends first is enough.  Each use holds the card's uses of the days
    after it, so that sequences grow without a join.  A much used card has no more
    rows than days and types, as its uses of one type and day are one.
    """
    kind = F.lower(F.trim("TRANSACTION_TYPE"))
    uses = (
        card_txns.select("CREDIT_CARD_NO", kind.alias("TYPE"), F.unix_date(event_date()).alias("DAY"))
        .where((F.length("TYPE") > 0) & F.col("DAY").isNotNull() & F.col("CREDIT_CARD_NO").isNotNull()).distinct()
    )
    cards = uses.select(F.count_distinct("CREDIT_CARD_NO")).scalar()
    days_after = Window.partitionBy("CREDIT_CARD_NO").orderBy("DAY").rangeBetween(1, max_days)
    shown = uses.select(
        "CREDIT_CARD_NO", F.array("TYPE").alias("SEQUENCE"), F.col("DAY").alias("LAST"), F.collect_list(F.struct("DAY", "TYPE")).over(days_after).alias("NEXT")
    ).where(F.size("NEXT") > 0)
    found = []
    for _ in range(1, max_length):
        later = F.filter("NEXT", lambda use: use["DAY"] > F.col("LAST"))
        first_day = F.array_min(F.filter(later, lambda use: use["TYPE"] == F.col("TYPE"))["DAY"])
        shown = shown.withColumn("TYPE", F.explode(F.array_distinct(later["TYPE"]))).select(
            "CREDIT_CARD_NO", F.concat("SEQUENCE", F.array("TYPE")).alias("SEQUENCE"), first_day.alias("LAST"), "NEXT"
        )
        share = F.col("CARDS") / cards
        frequent = (
            shown.groupBy("SEQUENCE").agg(F.count_distinct("CREDIT_CARD_NO").alias("CARDS"))
            .withColumn("CARD_SHARE", share).where(F.col("CARD_SHARE") >= min_share)
        )
        found.append(frequent)
        shown = shown.join(F.broadcast(frequent.select("SEQUENCE")), "SEQUENCE", "left_semi")
    return reduce(DataFrame.unionByName, found)


def level_changes(levels: np.ndarray) -> list[tuple[int, float, float]]:
    """Places where a series' level changes for good, with the mean levels before and after.

    The series is cut so that the squared distances from the means of the
    stretches, plus a price per cut, are least.  The price grows with the
    differences between neighbours, which chance alone causes.
    """
    n = len(levels)
    price = 6 * np.log(n) * np.mean(np.diff(levels) ** 2) / 2 if n > 1 else 0.0
    if price == 0:
        return []
    centred = levels - levels.mean()
    total, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred**2)])
    best = [(0.0, 0, 0)]  # cost, cuts and start of the last stretch
    for end in range(1, n + 1):
        choice = None
        for start in range(end):
            cost = best[start][0] + squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start) + (price if start else 0)
            cuts = best[start][1] + (start > 0)
            if choice is None or cost < choice[0] * (1 - 1e-9) or (cost <= choice[0] * (1 + 1e-9) and cuts < choice[1]):
                choice = cost, cuts, start
        best.append(choice)
    starts, end = [], n
    while end:
        end = best[end][2]
        starts.insert(0, end)
    means = [float(levels[a:b].mean()) for a, b in zip(starts, [*starts[1:], n])]
    return [(at, *pair) for at, pair in zip(starts[1:], zip(means, means[1:]))]


def branch_level_changes(latest: DataFrame, branches: DataFrame) -> DataFrame:
    """Months from which on a branch has another share of all transactions.

    ``latest`` has each transaction once.  A branch's monthly shares form one
    short array, however many transactions it has.
    """
    months_of = year_month_of("TIMEID")
    rows = (
        latest.where(months_of.rlike("^[0-9]{4}(0[1-9]|1[0-2])$"))
        .join(branches.select("BRANCH_CODE").distinct(), "BRANCH_CODE", "left_semi")
        .groupBy("BRANCH_CODE", months_of.alias("YEAR_MONTH")).agg(F.count(F.lit(1)).alias("N"))
    )
    levels = rows.withColumn("LEVEL", F.col("N") / F.sum("N").over(Window.partitionBy("YEAR_MONTH")))
    months = rows.select(F.array_sort(F.collect_set("YEAR_MONTH")).alias("MONTHS")).scalar()
    of_branch = levels.groupBy("BRANCH_CODE").agg(F.map_from_entries(F.collect_list(F.struct("YEAR_MONTH", "LEVEL"))).alias("LEVELS"))

    def find(series: pd.Series) -> pd.Series:
        return series.map(lambda x: [{"AT": at, "BEFORE": before, "AFTER": after} for at, before, after in level_changes(np.asarray(x, float))])

    changes = F.pandas_udf(find, "array<struct<AT: int, BEFORE: double, AFTER: double>>")
    series = of_branch.withColumn("MONTHS", months).select(
        "BRANCH_CODE", "MONTHS", F.transform("MONTHS", lambda m: F.coalesce(F.col("LEVELS")[m], F.lit(0.0))).alias("SERIES")
    )
    return series.select("BRANCH_CODE", "MONTHS", F.explode(changes("SERIES")).alias("C")).select(
        "BRANCH_CODE", F.get("MONTHS", F.col("C.AT")).alias("YEAR_MONTH"), F.col("C.BEFORE").alias("LEVEL_BEFORE"), F.col("C.AFTER").alias("LEVEL_AFTER")
    )
