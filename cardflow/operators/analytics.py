"""Customer, card, branch and type analytics over the curated tables.

Scale notes.  One card (and its SSN) may carry a large share of all
transactions, so:

* Joins to the customer table, which grows with the data and is never
  broadcast by force, happen *after* transactions are aggregated per card
  (or per card and month): the hot card becomes a handful of rows before
  any shuffle by card.
* Running totals per card are computed in two levels: per (card, day)
  totals and their running offsets over a small table, then a window per
  (card, day) for the rows themselves, so no task has to sort a hot card's
  whole history.
* Everything else is a single aggregation with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import event_date, exact_sum, half_up_ratio, money, month_of, ticks, ticks_to_money, utc_date, year_month_of
from cardflow.plans.storage import written_once



def customer_spend_profile(credit: DataFrame) -> DataFrame:
    """Per CUST_SSN: count, total and mean value, first and last date, cards used."""
    return credit.groupBy("CUST_SSN").agg(
        F.count(F.lit(1)).alias("TXN_COUNT"),
        money("TRANSACTION_VALUE").alias("TOTAL_VALUE"),
        F.avg("TRANSACTION_VALUE").alias("AVG_VALUE"),
        F.min("TIMEID").alias("FIRST_TIMEID"),
        F.max("TIMEID").alias("LAST_TIMEID"),
        F.count_distinct("CREDIT_CARD_NO").alias("CARD_COUNT"),
    )


def card_monthly_statement(credit: DataFrame) -> DataFrame:
    """Per card and month (yyyyMM): purchases, credits, net and transaction count.

    Sums are exact and 0 when there is nothing to add; NET equals PURCHASES
    plus CREDITS because all three are exact decimal sums of the same values.
    """
    v = ticks("TRANSACTION_VALUE")

    def total(expr: Column) -> Column:
        return ticks_to_money(F.coalesce(F.sum(expr), F.lit(0)))

    return (
        credit.where(F.col("TIMEID").isNotNull())
        .groupBy("CREDIT_CARD_NO", year_month_of("TIMEID").alias("STATEMENT_MONTH"))
        .agg(
            F.count(F.lit(1)).alias("TXN_COUNT"),
            total(F.when(v > 0, v)).alias("PURCHASES"),
            total(F.when(v < 0, v)).alias("CREDITS"),
            total(v).alias("NET"),
        )
    )


def branch_daily_activity(credit: DataFrame) -> DataFrame:
    """Count and value per branch code and day, known or unknown branches alike."""
    return (
        credit.where(F.col("TIMEID").isNotNull())
        .groupBy("BRANCH_CODE", "TIMEID")
        .agg(F.count(F.lit(1)).alias("TXN_COUNT"), money("TRANSACTION_VALUE").alias("TOTAL_VALUE"))
    )


def zip_month_activity(credit: DataFrame, customer: DataFrame) -> DataFrame:
    """Per customer ZIP and month (yyyyMM): count and value of the residents' transactions.

    Transactions are first reduced to one row per card and month with an
    exact partial sum; only those rows meet the customer table.  A card held
    by two customer rows counts twice, as the row-level pairing would.
    """
    per_card = (
        credit.where(F.col("TIMEID").isNotNull())
        .groupBy("CREDIT_CARD_NO", year_month_of("TIMEID").alias("YEAR_MONTH"))
        .agg(F.count(F.lit(1)).alias("_N"), exact_sum("TRANSACTION_VALUE").alias("_S"))
    )
    holders = customer.select("CREDIT_CARD_NO", "CUST_ZIP")
    return (
        per_card.join(holders, "CREDIT_CARD_NO", "inner")
        .groupBy("CUST_ZIP", "YEAR_MONTH")
        .agg(F.sum("_N").alias("TXN_COUNT"), ticks_to_money(F.sum("_S")).alias("TOTAL_VALUE"))
    )


def top_customers_by_state(credit: DataFrame, customer: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers (by state and SSN of the customer row) with the largest spend per state.

    Spend is pre-aggregated per card before meeting the customer table; the
    ``row_number() <= n`` filter lets Spark keep only each partition's best
    ``n`` rows per state before the final shuffle.
    """
    per_card = credit.groupBy("CREDIT_CARD_NO").agg(exact_sum("TRANSACTION_VALUE").alias("_S"))
    totals = (
        per_card.join(customer.select("CREDIT_CARD_NO", "CUST_STATE", "SSN"), "CREDIT_CARD_NO", "inner")
        .groupBy("CUST_STATE", "SSN")
        .agg(ticks_to_money(F.sum("_S")).alias("TOTAL_VALUE"))
    )
    w = Window.partitionBy("CUST_STATE").orderBy(F.desc_nulls_last("TOTAL_VALUE"), F.asc_nulls_last("SSN"))
    return (
        totals.withColumn("RANK", F.row_number().over(w))
        .where(F.col("RANK") <= n)
        .select("CUST_STATE", F.col("RANK").cast("int").alias("RANK"), "SSN", "TOTAL_VALUE")
    )


def previous_year_month(ym: Column) -> Column:
    """``yyyyMM`` of the calendar month before; ``201801`` gives ``201712``."""
    y = F.substring(ym, 1, 4).cast("int")
    m = F.substring(ym, 5, 2).cast("int")
    return F.when(m == 1, F.concat((y - 1).cast("string"), F.lit("12"))).otherwise(
        F.concat(y.cast("string"), F.lpad((m - 1).cast("string"), 2, "0"))
    )


def type_month_over_month(credit: DataFrame) -> DataFrame:
    """Total per type and month with the previous calendar month's total and the change in percent."""
    totals = (
        credit.where(F.col("TIMEID").isNotNull())
        .groupBy(year_month_of("TIMEID").alias("YEAR_MONTH"), "TRANSACTION_TYPE")
        .agg(exact_sum("TRANSACTION_VALUE").alias("_T"))
    )
    prev = totals.select(
        F.col("YEAR_MONTH").alias("_PYM"), F.col("TRANSACTION_TYPE").alias("_PTYPE"), F.col("_T").alias("_P")
    )
    joined = totals.join(
        prev,
        (previous_year_month(F.col("YEAR_MONTH")) == F.col("_PYM")) & F.col("TRANSACTION_TYPE").eqNullSafe(F.col("_PTYPE")),
        "left",
    )
    change = half_up_ratio((F.col("_T") - F.col("_P")) * 100, F.col("_P"), 2)
    return joined.select(
        "YEAR_MONTH",
        "TRANSACTION_TYPE",
        ticks_to_money("_T").alias("TOTAL_VALUE"),
        ticks_to_money("_P").alias("PREV_TOTAL_VALUE"),
        change.alias("CHANGE_PCT"),
    )


def card_cumulative_spend(credit: DataFrame) -> DataFrame:
    """Running total of each card's spend up to and including every transaction.

    Order is (TIMEID, TRANSACTION_ID); identical keys share one total that
    includes all of them.  Level one: exact totals per (card, day) and their
    running offsets, a window over a table with one row per card and day.
    Level two: the running sum inside each (card, day), plus the offset.
    """
    rows = credit.where(F.col("TIMEID").isNotNull()).select(
        "TRANSACTION_ID", "CREDIT_CARD_NO", "TIMEID", "TRANSACTION_VALUE"
    )
    per_day = rows.groupBy("CREDIT_CARD_NO", "TIMEID").agg(exact_sum("TRANSACTION_VALUE").alias("_DAY"))
    before = Window.partitionBy("CREDIT_CARD_NO").orderBy("TIMEID").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("_OFFSET", F.coalesce(F.sum("_DAY").over(before), F.lit(0).cast("long"))).drop("_DAY")
    within = (
        Window.partitionBy("CREDIT_CARD_NO", "TIMEID")
        .orderBy("TRANSACTION_ID")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.coalesce(F.sum(ticks("TRANSACTION_VALUE")).over(within), F.lit(0).cast("long"))
    return (
        rows.withColumn("_RUN", running)
        .join(offsets, ["CREDIT_CARD_NO", "TIMEID"], "inner")
        .select(
            "TRANSACTION_ID",
            "CREDIT_CARD_NO",
            "TIMEID",
            "TRANSACTION_VALUE",
            ticks_to_money(F.col("_OFFSET") + F.col("_RUN")).alias("CUMULATIVE_VALUE"),
        )
    )


def dormant_customers(customer: DataFrame, credit: DataFrame, year: int = 2018) -> DataFrame:
    """Customer cards without a transaction in ``year``, with the card's last TIMEID.

    One aggregate per card over the transactions gives both the last date
    and whether the card was active in the year; the distinct customer
    (SSN, card) pairs are then matched against it.
    """
    prefix = f"{int(year):04d}"
    per_card = credit.where(F.col("CREDIT_CARD_NO").isNotNull()).groupBy("CREDIT_CARD_NO").agg(
        F.max("TIMEID").alias("LAST_TIMEID"),
        F.max(F.when(F.col("TIMEID").startswith(prefix), F.lit(True))).alias("_ACTIVE"),
    )
    pairs = customer.select("SSN", "CREDIT_CARD_NO").distinct()
    return (
        pairs.join(per_card, "CREDIT_CARD_NO", "left")
        .where(F.col("_ACTIVE").isNull())
        .select("SSN", "CREDIT_CARD_NO", "LAST_TIMEID")
    )


def idle_branches(branch: DataFrame, credit: DataFrame) -> DataFrame:
    """Branch codes that no transaction names."""
    used = credit.select("BRANCH_CODE").where(F.col("BRANCH_CODE").isNotNull()).distinct()
    return (
        branch.select("BRANCH_CODE").where(F.col("BRANCH_CODE").isNotNull()).distinct().join(used, "BRANCH_CODE", "left_anti")
    )


def state_month_type_rollup(credit: DataFrame, branch: DataFrame) -> DataFrame:
    """Counts and values by state, month and type, with subtotals and a grand total.

    ``rollup`` computes all four levels in one aggregation; ``grouping_id``
    tells a subtotal's NULL apart from a NULL value in the data.
    """
    pairs = credit.select("BRANCH_CODE", "TIMEID", "TRANSACTION_TYPE", "TRANSACTION_VALUE").join(
        branch.select("BRANCH_CODE", "BRANCH_STATE"), "BRANCH_CODE", "inner"
    )
    rolled = pairs.rollup("BRANCH_STATE", month_of("TIMEID").alias("MONTH"), "TRANSACTION_TYPE").agg(
        F.grouping_id().alias("_GID"),
        F.count(F.lit(1)).alias("TXN_COUNT"),
        money("TRANSACTION_VALUE").alias("TOTAL_VALUE"),
    )
    level = F.when(F.col("_GID") == 0, 0).when(F.col("_GID") == 1, 1).when(F.col("_GID") == 3, 2).otherwise(3)
    return rolled.select(
        level.cast("int").alias("LEVEL"), "BRANCH_STATE", "MONTH", "TRANSACTION_TYPE", "TXN_COUNT", "TOTAL_VALUE"
    )


def value_outliers_by_type(credit: DataFrame, limit: float = 3.0) -> DataFrame:
    """Transactions more than ``limit`` population standard deviations from their type's mean.

    The per-type statistics have one row per distinct type, a categorical
    column, so written once they are small enough for Spark to broadcast.  The join is NULL-safe, since NULL is a type of its own.
    """
    valued = credit.where(F.col("TRANSACTION_VALUE").isNotNull())
    stats = valued.groupBy(F.col("TRANSACTION_TYPE").alias("_TYPE")).agg(
        F.avg("TRANSACTION_VALUE").alias("TYPE_MEAN"), F.stddev_pop("TRANSACTION_VALUE").alias("TYPE_STDDEV")
    )
    joined = valued.join(written_once(stats, "type_statistics"), F.col("TRANSACTION_TYPE").eqNullSafe(F.col("_TYPE")), "inner").where(
        F.col("TYPE_STDDEV") > 0
    )
    z = (F.col("TRANSACTION_VALUE") - F.col("TYPE_MEAN")) / F.col("TYPE_STDDEV")
    return (
        joined.withColumn("Z_SCORE", z)
        .where(F.abs(F.col("Z_SCORE")) > limit)
        .select("TRANSACTION_ID", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TYPE_MEAN", "TYPE_STDDEV", "Z_SCORE")
    )


def branch_state_type_share(credit: DataFrame, branch: DataFrame) -> DataFrame:
    """Each type's percentage of the transactions of each branch state."""
    counts = (
        credit.select("BRANCH_CODE", "TRANSACTION_TYPE")
        .join(branch.select("BRANCH_CODE", "BRANCH_STATE").where(F.col("BRANCH_STATE").isNotNull()), "BRANCH_CODE")
        .groupBy("BRANCH_STATE", "TRANSACTION_TYPE")
        .agg(F.count(F.lit(1)).alias("TOTAL_COUNT"))
    )
    state_total = F.sum("TOTAL_COUNT").over(Window.partitionBy("BRANCH_STATE"))
    return counts.select(
        "BRANCH_STATE",
        "TRANSACTION_TYPE",
        "TOTAL_COUNT",
        half_up_ratio(F.col("TOTAL_COUNT") * F.lit(100), state_total, 4).alias("SHARE_PERCENTAGE"),
    )


def _latest_first(ts: str) -> Column:
    """A key whose ascending order puts the latest timestamp first and NULL last."""
    return F.coalesce(-F.unix_micros(F.col(ts)), F.lit(2**63 - 1))


def dedupe_transactions(credit: DataFrame) -> DataFrame:
    """One row per TRANSACTION_ID: the latest received version.

    Among versions received at the same time the smallest row (remaining
    columns in order, NULL first) wins.  ``min(struct(-received, ...))`` is a
    hash aggregate with partial results, so no id's versions are sorted.
    """
    others = [c for c in credit.columns if c not in ("TRANSACTION_ID", "RECEIVED_AT")]
    best = credit.groupBy("TRANSACTION_ID").agg(
        F.min(F.struct(_latest_first("RECEIVED_AT").alias("_NEG"), *others, "RECEIVED_AT")).alias("_B")
    )
    return best.select("TRANSACTION_ID", *[F.col(f"_B.{c}").alias(c) for c in others], F.col("_B.RECEIVED_AT").alias("RECEIVED_AT")).select(
        *credit.columns
    )


def branch_month_ranking(credit: DataFrame, branch: DataFrame) -> DataFrame:
    """Branches ranked by value within each month (yyyyMM), with the change since the month before.

    Transactions pair with every branch row of their code (unknown branches
    drop out); rows without TIMEID are left out.  VALUE_RANK is the rank by
    total value, largest first (ties share a rank); PREV_RANK is the
    branch's rank in the previous calendar month, NULL if it had no
    transactions then; RANK_CHANGE is PREV_RANK minus VALUE_RANK, so moving
    up is positive.  The windows run over one row per month and branch.
    """
    totals = (
        credit.where(F.col("TIMEID").isNotNull())
        .select("BRANCH_CODE", year_month_of("TIMEID").alias("YEAR_MONTH"), "TRANSACTION_VALUE")
        .join(branch.select("BRANCH_CODE"), "BRANCH_CODE", "inner")
        .groupBy("YEAR_MONTH", "BRANCH_CODE")
        .agg(exact_sum("TRANSACTION_VALUE").alias("_TOTAL"))
    )
    ranked = totals.withColumn(
        "VALUE_RANK", F.rank().over(Window.partitionBy("YEAR_MONTH").orderBy(F.desc_nulls_last("_TOTAL")))
    )
    previous = ranked.select(
        F.col("YEAR_MONTH").alias("_PYM"), F.col("BRANCH_CODE").alias("_PCODE"), F.col("VALUE_RANK").alias("PREV_RANK")
    )
    joined = ranked.join(
        previous,
        (previous_year_month(F.col("YEAR_MONTH")) == F.col("_PYM")) & (F.col("BRANCH_CODE") == F.col("_PCODE")),
        "left",
    )
    return joined.select(
        "YEAR_MONTH",
        "BRANCH_CODE",
        ticks_to_money("_TOTAL").alias("TOTAL_VALUE"),
        F.col("VALUE_RANK").cast("int").alias("VALUE_RANK"),
        F.col("PREV_RANK").cast("int").alias("PREV_RANK"),
        (F.col("PREV_RANK") - F.col("VALUE_RANK")).cast("int").alias("RANK_CHANGE"),
    )


def card_first_use(card_issues: DataFrame, card_txns: DataFrame) -> DataFrame:
    """Per card, its first issue, first and last real transaction date, and the days from issue to first use."""
    issued = card_issues.select("CREDIT_CARD_NO", F.to_date("ISSUED_AT").alias("ISSUED"), F.lit(None).cast("date").alias("USED"))
    used = card_txns.select("CREDIT_CARD_NO", F.lit(None).cast("date").alias("ISSUED"), event_date().alias("USED"))
    cards = issued.unionByName(used).groupBy("CREDIT_CARD_NO").agg(
        F.min("ISSUED").alias("ISSUE_DATE"), F.min("USED").alias("FIRST_USE"), F.max("USED").alias("LAST_USE")
    )
    return cards.withColumn("DAYS_TO_FIRST_USE", F.datediff("FIRST_USE", "ISSUE_DATE"))


def double_charges(credit: DataFrame) -> DataFrame:
    """Sets of transactions with the same card, branch, day and value, which were probably charged more than once."""
    shared = ["CREDIT_CARD_NO", "BRANCH_CODE", "TIMEID", "TRANSACTION_VALUE"]
    charged = dedupe_transactions(credit).where("TRANSACTION_VALUE > 0 and BRANCH_CODE is not null and TIMEID is not null")
    sets = charged.groupBy(*shared).agg(F.sort_array(F.collect_list("TRANSACTION_ID")).alias("TRANSACTION_IDS"))
    excess = F.col("TRANSACTION_VALUE").cast("decimal(20,6)") * (F.size("TRANSACTION_IDS") - 1)
    return sets.where(F.size("TRANSACTION_IDS") > 1).select(
        F.col("TRANSACTION_IDS")[0].alias("FIRST_TRANSACTION_ID"), *shared, "TRANSACTION_IDS", F.round(excess, 2).cast("double").alias("EXCESS_VALUE")
    )


def customer_retention(card_txns: DataFrame) -> DataFrame:
    """Per month of first activity and months since, how many of those customers were active.

    A customer's active months are distinct rows, so the busiest one is no
    larger than any other.
    """
    month = F.when(F.col("MONTH").between(1, 12) & F.col("YEAR").between(1, 9999), F.col("YEAR") * 12 + F.col("MONTH") - 1)
    active = card_txns.select("CUST_SSN", month.alias("ACTIVE")).where("CUST_SSN is not null and ACTIVE is not null").distinct()
    cohort = F.min("ACTIVE").over(Window.partitionBy("CUST_SSN"))
    counts = active.withColumn("COHORT", cohort).groupBy("COHORT", "ACTIVE").agg(F.count("*").alias("CUSTOMERS"))
    # One row per pair of months from here on.
    last = F.max("ACTIVE").over(Window.partitionBy())
    sizes = counts.withColumn("LAST", last).where("COHORT = ACTIVE").select("COHORT", F.col("CUSTOMERS").alias("COHORT_SIZE"), F.explode(F.sequence("COHORT", "LAST")).alias("ACTIVE"))
    found = F.coalesce("CUSTOMERS", F.lit(0))
    return sizes.join(counts, ["COHORT", "ACTIVE"], "left").select(
        F.make_date((F.col("COHORT") / 12).cast("int"), (F.col("COHORT") % 12 + 1).cast("int"), F.lit(1)).alias("COHORT_MONTH"),
        (F.col("ACTIVE") - F.col("COHORT")).cast("int").alias("MONTHS_SINCE"),
        "COHORT_SIZE",
        found.alias("ACTIVE_CUSTOMERS"),
        (found / F.col("COHORT_SIZE")).alias("RETENTION"),
    )


def main_branch_by_customer(credit: DataFrame, branch: DataFrame, customer: DataFrame) -> DataFrame:
    """Per SSN, the known branch with most of its cards' transactions, and whether that lies in a home state.

    The lowest code wins a tie.  Transactions are counted per card and branch
    before the customers join, so repeated customer rows add nothing.
    """
    used = (
        credit.join(branch.select("BRANCH_CODE"), "BRANCH_CODE", "left_semi")
        .groupBy("CREDIT_CARD_NO", "BRANCH_CODE")
        .agg(F.count(F.lit(1)).alias("N"))
    )
    holders = customer.where(F.col("SSN").isNotNull()).select("SSN", "CREDIT_CARD_NO").distinct()
    best = F.max(F.struct("N", (-F.col("BRANCH_CODE")).alias("NEG_CODE")))
    main = (
        used.join(holders, "CREDIT_CARD_NO")
        .groupBy("SSN", "BRANCH_CODE")
        .agg(F.sum("N").alias("N"))
        .groupBy("SSN")
        .agg(best.alias("BEST"), F.sum("N").alias("ALL_TXNS"))
        .select("SSN", (-F.col("BEST.NEG_CODE")).alias("MAIN_BRANCH"), F.col("BEST.N").alias("BRANCH_TXNS"), "ALL_TXNS")
    )
    state = lambda column: F.upper(F.trim(column)).alias("STATE")
    branch_states = branch.select(F.col("BRANCH_CODE").alias("MAIN_BRANCH"), state("BRANCH_STATE")).distinct()
    at_home = (
        main.join(branch_states, "MAIN_BRANCH")
        .join(customer.select("SSN", state("CUST_STATE")), ["SSN", "STATE"], "left_semi")
        .select("SSN", F.lit(True).alias("HOME"))
        .distinct()
    )
    return (
        holders.select("SSN")
        .distinct()
        .join(main, "SSN", "left")
        .join(at_home, "SSN", "left")
        .select(
            "SSN",
            "MAIN_BRANCH",
            F.coalesce("BRANCH_TXNS", F.lit(0)).alias("BRANCH_TXNS"),
            F.coalesce("ALL_TXNS", F.lit(0)).alias("ALL_TXNS"),
            F.when(F.col("MAIN_BRANCH").isNotNull(), F.coalesce("HOME", F.lit(False))).alias("IN_HOME_STATE"),
        )
    )


def spend_between_states(credit: DataFrame, branch: DataFrame, customer: DataFrame) -> DataFrame:
    """Transactions and their value per customer state and branch state, whatever their case and outer spaces.

    A transaction counts once in each pair of its card's and its branch's
    states.  The transactions are added up by card and branch before either join.
    """
    state = lambda column: F.upper(F.trim(column)).alias(column)
    sums = [F.sum("TXN_COUNT").alias("TXN_COUNT"), F.sum("TICKS").alias("TICKS")]
    return (
        credit.groupBy("CREDIT_CARD_NO", "BRANCH_CODE")
        .agg(F.count(F.lit(1)).alias("TXN_COUNT"), exact_sum("TRANSACTION_VALUE").alias("TICKS"))
        .join(branch.select("BRANCH_CODE", state("BRANCH_STATE")).distinct(), "BRANCH_CODE")
        .groupBy("CREDIT_CARD_NO", "BRANCH_STATE")
        .agg(*sums)
        .join(customer.select("CREDIT_CARD_NO", state("CUST_STATE")).distinct(), "CREDIT_CARD_NO")
        .groupBy("CUST_STATE", "BRANCH_STATE")
        .agg(*sums)
        .select("CUST_STATE", "BRANCH_STATE", "TXN_COUNT", ticks_to_money("TICKS").alias("TOTAL_VALUE"))
    )


def restated_monthly_totals(credit: DataFrame) -> DataFrame:
    """Count and value of each month as they stood at its end and at the end of every month since.

    At any time an id's latest received version counts, in the month of its
    TIMEID.  Late records and corrections so change totals after the month's end.

    An id's versions are first cut to the last one of each month of receipt.
    Each adds to its month's totals from then on until the next one replaces it,
    so the totals are running sums of small monthly changes.
    """
    others = [c for c in credit.columns if c not in ("TRANSACTION_ID", "RECEIVED_AT")]
    month_number = lambda day: F.year(day) * 12 + F.month(day) - 1
    received = month_number(utc_date("RECEIVED_AT"))
    versions = (
        credit.withColumn("_RECEIVED", received)
        .groupBy("TRANSACTION_ID", "_RECEIVED")
        .agg(F.min(F.struct(_latest_first("RECEIVED_AT").alias("_NEG"), *others)).alias("_B"))
        .select("TRANSACTION_ID", "_RECEIVED", year_month_of("_B.TIMEID").alias("YEAR_MONTH"), ticks("_B.TRANSACTION_VALUE").alias("_V"))
        .withColumn("_UNTIL", F.lead("_RECEIVED").over(Window.partitionBy("TRANSACTION_ID").orderBy("_RECEIVED")))
    )
    number = lambda c: F.substring(c, 1, 4).try_cast("int") * 12 + F.substring(c, 5, 2).try_cast("int") - 1
    real = F.col("YEAR_MONTH").rlike("^[0-9]{4}(0[1-9]|1[0-2])$")
    change = lambda at, sign: F.struct(
        F.greatest(F.lit(0), F.col(at) - number("YEAR_MONTH")).alias("MONTHS_LATER"), F.lit(sign).alias("N"), (F.col("_V") * sign).alias("V"),
        F.when(F.col("_V").isNotNull(), sign).otherwise(0).alias("FILLED"),
    )
    changes = F.when(F.col("_UNTIL").isNull(), F.array(change("_RECEIVED", 1))).otherwise(F.array(change("_RECEIVED", 1), change("_UNTIL", -1)))
    moved = (
        versions.where(real)
        .select("YEAR_MONTH", F.inline(changes))
        .groupBy("YEAR_MONTH", "MONTHS_LATER")
        .agg(*[F.sum(x).alias(x) for x in ("N", "V", "FILLED")])
    )
    last = credit.select(F.max(received)).scalar()
    months = credit.select(year_month_of("TIMEID").alias("YEAR_MONTH")).where(real).distinct()
    every = months.select(
        "YEAR_MONTH", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), last - number("YEAR_MONTH")))).alias("MONTHS_LATER")
    )
    until_then = Window.partitionBy("YEAR_MONTH").orderBy("MONTHS_LATER").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = lambda x: F.coalesce(F.sum(x).over(until_then), F.lit(0))
    return every.join(moved, ["YEAR_MONTH", "MONTHS_LATER"], "left").select(
        "YEAR_MONTH", "MONTHS_LATER", so_far("N").alias("TXN_COUNT"),
        F.when(so_far("FILLED") > 0, ticks_to_money(so_far("V"))).alias("TOTAL_VALUE"),
    )
