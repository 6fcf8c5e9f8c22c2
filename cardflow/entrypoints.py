"""One function per job, taking ``(spark, data_dir)``.

``data_dir`` is a folder of raw tables (``card_txns``, ``cardholders``,
``branches``, ``landing_lines`` and the request tables, one Parquet dataset
each).  Every function reads the whole tables it needs, curates them the same
way, runs its operator and returns the result as a lazy DataFrame.  Jobs that
write (curation, loading, merging, publishing, streaming) write under the
session's work root (``spark.checkpoint.dir``).  Loads, streams, published
reports and monthly totals keep one folder per data folder there and go on
from it on the next call.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import session
from cardflow.operators import (
    analytics, approx, changes, cleaning, duplicates, history, identity, maintenance, masking, network, patterns, quality, reports, segments,
)
from cardflow.plans import compact, curate, export, load, load_database, merge, publish, refresh, storage
from cardflow.sources import tables
from cardflow.streaming import jobs as streaming_jobs
from cardflow.streaming import sinks


def _credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_credit(tables.card_txns(spark, data_dir))


def _branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_branches(tables.branches(spark, data_dir))


def _customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(tables.cardholders(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)


def _new_version(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    return storage.write_version(df, session.new_run_dir(spark, f"versions/{table}"))


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated customer table, written as a new version; rows over a length limit are quarantined."""
    raw = tables.cardholders(spark, data_dir)
    folder = session.new_run_dir(spark, "versions/customer")
    storage.write_version(cleaning.rejected_customers(raw), f"{folder}/quarantine")
    return storage.write_version(cleaning.clean_customers(raw), f"{folder}/customer")


def clean_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated branch table, written as a new version."""
    return _new_version(spark, _branch(spark, data_dir), "branch")


def clean_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated transaction table, written as a new version."""
    return _new_version(spark, _credit(spark, data_dir), "credit")


def branch_zip_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy ZIP-default statements as they run: one extra ZIP-only row."""
    return cleaning.branch_zip_as_written(tables.branches(spark, data_dir))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def busiest_zip_month(spark: SparkSession, data_dir: str) -> tuple[str, int, int] | None:
    """The ZIP and month with the most resident transactions (ties: lowest ZIP, earliest month).

    Used to pick a non-empty default for the ZIP listing; one small
    aggregate brought back as a single row.
    """
    activity = analytics.zip_month_activity(_credit(spark, data_dir), _customer(spark, data_dir))
    best = (
        activity.where(F.col("CUST_ZIP").isNotNull())
        .orderBy(F.desc("TXN_COUNT"), F.asc("CUST_ZIP"), F.asc("YEAR_MONTH"))
        .select("CUST_ZIP", "YEAR_MONTH")
        .first()
    )
    if best is None:
        return None
    return best["CUST_ZIP"], int(best["YEAR_MONTH"][:4]), int(best["YEAR_MONTH"][4:6])


def transactions_by_zip_month(
    spark: SparkSession, data_dir: str, zip_code: str | None = None, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Transactions of one ZIP's residents in one month; the busiest ZIP and month unless all three are given."""
    credit, customer = _credit(spark, data_dir), _customer(spark, data_dir)
    asked = (zip_code, year, month)
    pick = asked if None not in asked else busiest_zip_month(spark, data_dir) or ("00000", 1900, 1)
    return reports.transactions_by_zip_month(credit, customer, *pick)


def busiest_card(spark: SparkSession, data_dir: str) -> str | None:
    """The card with the most transactions (ties: lowest number)."""
    best = (
        tables.card_txns(spark, data_dir)
        .groupBy("CREDIT_CARD_NO")
        .count()
        .orderBy(F.desc("count"), F.asc("CREDIT_CARD_NO"))
        .first()
    )
    return None if best is None else best["CREDIT_CARD_NO"]


def card_transactions_between(
    spark: SparkSession, data_dir: str, card_no: str | None = None, start: str = "20180101", end: str = "20181231"
) -> DataFrame:
    """One card's transactions between two dates, newest first; the busiest card unless one is given."""
    card = card_no or busiest_card(spark, data_dir) or ""
    return reports.card_transactions_between(
        _credit(spark, data_dir), _customer(spark, data_dir), card, start, end
    )


def totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of non-NULL types and total value per exact transaction type."""
    return reports.totals_by_type(_credit(spark, data_dir))


def totals_by_branch_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of non-NULL types and total value per branch state."""
    return reports.totals_by_branch_state(_credit(spark, data_dir), _branch(spark, data_dir))


def type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types ranked by how many of their transactions carry a value."""
    return reports.type_frequency(_credit(spark, data_dir))


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer states ranked by number of card records (not distinct)."""
    return reports.customers_by_state(_customer(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` SSNs with the largest total value; ties go to the lower SSN."""
    return reports.top_customers(_credit(spark, data_dir), 10)


def months_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months (years pooled) by total value; the first ``n`` if given."""
    return reports.months_by_value(_credit(spark, data_dir))


def top_three_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three calendar months, years pooled, with the largest total value."""
    return reports.months_by_value(_credit(spark, data_dir), 3)


def branches_by_type_value(spark: SparkSession, data_dir: str, txn_type: str = "Healthcare") -> DataFrame:
    """Branches ranked by total value of one transaction type."""
    return reports.branches_by_type_value(_credit(spark, data_dir), _branch(spark, data_dir), txn_type)


def top_healthcare_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch with the largest total value of healthcare transactions (lowest code on a tie)."""
    return reports.branches_by_type_value(_credit(spark, data_dir), _branch(spark, data_dir), "Healthcare", n=1)


def busiest_branch_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the branch with the most transactions; the lowest code wins a tie."""
    return reports.busiest_branch_per_day(_credit(spark, data_dir), _branch(spark, data_dir))


def transactions_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per known branch, fewest first, then by code."""
    return reports.transactions_per_branch(_credit(spark, data_dir), _branch(spark, data_dir))


def type_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types by number of transactions at known branches."""
    return reports.type_popularity(_credit(spark, data_dir), _branch(spark, data_dir))


def type_popularity_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types ranked by the number of distinct known branches where they occur."""
    return reports.type_popularity(_credit(spark, data_dir), _branch(spark, data_dir), distinct_branches=True)


def months_for_type(spark: SparkSession, data_dir: str, txn_type: str = "Bills") -> DataFrame:
    """Calendar months ranked by the transactions of one type at known branches."""
    return reports.months_for_type(_credit(spark, data_dir), _branch(spark, data_dir), txn_type)


def months_for_type_by_value(spark: SparkSession, data_dir: str, txn_type: str = "Bills") -> DataFrame:
    """Calendar months ranked by the total value of Bills transactions at known branches."""
    return reports.months_for_type(_credit(spark, data_dir), _branch(spark, data_dir), txn_type, by="value")


def type_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's percentage of its calendar month's transaction count."""
    return reports.type_share_by_month(_credit(spark, data_dir))


def type_share_by_month_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly type-share report, also registered as a view for SQL users."""
    return reports.type_share_by_month_view(_credit(spark, data_dir))


def top_type_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch state, the most frequent type(s); ties are all kept."""
    return reports.top_type_by_state(_credit(spark, data_dir), _branch(spark, data_dir))


def bottom_type_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch state, the least frequent type(s) among those occurring there."""
    return reports.bottom_type_by_state(_credit(spark, data_dir), _branch(spark, data_dir))


def top_type_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month, the most frequent type(s) at known branches; ties kept."""
    return reports.top_type_by_month(_credit(spark, data_dir), _branch(spark, data_dir))


def top_type_by_month_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top type per month as the legacy query runs: counts matched to any month's maximum."""
    return reports.top_type_by_month(_credit(spark, data_dir), _branch(spark, data_dir), match_month=False)


def transactions_of_type(spark: SparkSession, data_dir: str, txn_type: str = "Bills") -> DataFrame:
    """Every transaction of one type, matched ignoring case and trailing spaces."""
    return reports.transactions_of_type(_credit(spark, data_dir), txn_type)


# ---------------------------------------------------------------------------
# Account maintenance: each job writes its new table as a new version
# ---------------------------------------------------------------------------


def insert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table after appending the day's customer requests."""
    result = maintenance.insert_customers(_customer(spark, data_dir), _requests(spark, data_dir, "customer_requests"))
    return _new_version(spark, result, "customer")


def update_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table after the day's phone updates."""
    result = maintenance.update_phones(_customer(spark, data_dir), _requests(spark, data_dir, "phone_updates"))
    return _new_version(spark, result, "customer")


def adjust_transaction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction table after the day's value adjustments."""
    result = maintenance.adjust_transaction_values(
        _credit(spark, data_dir), _requests(spark, data_dir, "value_adjustments")
    )
    return _new_version(spark, result, "credit")


def delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table after the day's closure requests."""
    result = maintenance.delete_customers(_customer(spark, data_dir), _requests(spark, data_dir, "closure_requests"))
    return _new_version(spark, result, "customer")


def verify_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each looked-up SSN exists."""
    return maintenance.verify_customers(_customer(spark, data_dir), _requests(spark, data_dir, "account_lookups"))


def account_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-detail lines for each name lookup."""
    return maintenance.account_details(_customer(spark, data_dir), _requests(spark, data_dir, "account_lookups"))


def modify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table after the day's email and phone edits."""
    result = maintenance.modify_accounts(_customer(spark, data_dir), _requests(spark, data_dir, "account_edits"))
    return _new_version(spark, result, "customer")


def modify_accounts_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status message of each email and phone edit."""
    return maintenance.modify_accounts_status(_customer(spark, data_dir), _requests(spark, data_dir, "account_edits"))


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table after the day's whole-customer upserts."""
    result = maintenance.upsert_customers(_customer(spark, data_dir), _requests(spark, data_dir, "customer_requests"))
    return _new_version(spark, result, "customer")


def upsert_customers_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status message of each upsert."""
    return maintenance.upsert_customers_status(
        _customer(spark, data_dir), _requests(spark, data_dir, "customer_requests")
    )


def _day_of_maintenance(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The customer table after all of the day's requests, and what each request did.

    The new version and one status row per request are written side by
    side; both are deterministic, so a rerun after a stop writes the same.
    """
    inputs = (
        _customer(spark, data_dir),
        _requests(spark, data_dir, "customer_requests"),
        _requests(spark, data_dir, "phone_updates"),
        _requests(spark, data_dir, "account_edits"),
        _requests(spark, data_dir, "closure_requests"),
    )
    folder = session.new_run_dir(spark, "versions/customer")
    outputs = {
        "status": maintenance.apply_account_maintenance_status(*inputs),
        "customer": maintenance.apply_account_maintenance(*inputs),
    }
    # Two independent jobs over the same inputs, submitted together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        return dict(zip(outputs, pool.map(lambda n: storage.write_version(outputs[n], f"{folder}/{n}"), outputs)))


def apply_account_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table after all of the day's requests in one global order."""
    return _day_of_maintenance(spark, data_dir)["customer"]


def apply_account_maintenance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the day's requests did, as calls one after the other would report it."""
    return _day_of_maintenance(spark, data_dir)["status"].select("REQUEST_ID", "MESSAGE", "ROWS_REMOVED")


# ---------------------------------------------------------------------------
# Analytics, data quality and sketches
# ---------------------------------------------------------------------------


def branch_month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches ranked by monthly value, with the change in rank since the month before."""
    return analytics.branch_month_ranking(_credit(spark, data_dir), _branch(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of every customer's card record, from the customer file and later deliveries."""
    return history.customer_history(tables.cardholders(spark, data_dir), _ingest(spark, data_dir, "customer"))


def transactions_with_card_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with the card holder's details as they were on its day."""
    return history.transactions_with_card_details(tables.card_txns(spark, data_dir), customer_history(spark, data_dir))


def customer_master(spark: SparkSession, data_dir: str, now: str | None = None) -> DataFrame:
    """One up-to-date record per customer from all card records and deliveries."""
    return history.customer_master(tables.cardholders(spark, data_dir), _ingest(spark, data_dir, "customer"), now)


def restated_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's count and value changed after its end."""
    return analytics.restated_monthly_totals(_credit(spark, data_dir))


def frequent_type_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of purchase that often follow each other on a card within a week."""
    return patterns.frequent_type_sequences(tables.card_txns(spark, data_dir))


def branch_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from which on a branch has a lastingly higher or lower share of the business."""
    latest = analytics.dedupe_transactions(_credit(spark, data_dir))
    return patterns.branch_level_changes(latest, tables.branches(spark, data_dir))


def branch_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches by their place in the network of shared customers."""
    return network.branch_influence(tables.branches(spark, data_dir), tables.card_txns(spark, data_dir))


def masked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions without card numbers and SSNs, written with a customer table that has the same tokens."""
    folder, secret = session.new_run_dir(spark, "masked"), masking.masking_secret()
    storage.write_version(masking.masked_customers(_customer(spark, data_dir), secret), f"{folder}/customer")
    return storage.write_version(masking.masked_transactions(_credit(spark, data_dir), secret), f"{folder}/credit")


def customer_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the day's maintenance changed in the customer table, written for other systems to fetch.

    The changes are applied to the old version first, to check that this gives the new one.
    """
    before, after = _customer(spark, data_dir), apply_account_maintenance(spark, data_dir)
    found = storage.write_version(changes.table_changes(before, after, "SSN"), session.new_run_dir(spark, "changes/customer"))
    if not changes.table_changes(changes.apply_changes(before, found), after, "SSN").isEmpty():
        raise RuntimeError("the changes do not give the new customer table")
    return found


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CUST_SSN: count, total and mean value, first and last date, cards used."""
    return analytics.customer_spend_profile(_credit(spark, data_dir))


def card_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and month (yyyyMM): purchases, credits, net and transaction count."""
    return analytics.card_monthly_statement(_credit(spark, data_dir))


def branch_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value per branch code and day, known or unknown branches alike."""
    return analytics.branch_daily_activity(_credit(spark, data_dir))


def zip_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer ZIP and month (yyyyMM): count and value of the residents' transactions."""
    return analytics.zip_month_activity(_credit(spark, data_dir), _customer(spark, data_dir))


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` customers (by state and SSN of the customer row) with the largest spend per state."""
    return analytics.top_customers_by_state(_credit(spark, data_dir), _customer(spark, data_dir))


def type_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total per type and month with the previous calendar month's total and the change in percent."""
    return analytics.type_month_over_month(_credit(spark, data_dir))


def card_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each card's spend up to and including every transaction."""
    return analytics.card_cumulative_spend(_credit(spark, data_dir))


def dormant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer cards without a transaction in ``year``, with the card's last TIMEID."""
    return analytics.dormant_customers(_customer(spark, data_dir), _credit(spark, data_dir), 2018)


def idle_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch codes that no transaction names."""
    return analytics.idle_branches(tables.branches(spark, data_dir), tables.card_txns(spark, data_dir))


def state_month_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and values by state, month and type, with subtotals and a grand total."""
    return analytics.state_month_type_rollup(_credit(spark, data_dir), _branch(spark, data_dir))


def value_outliers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions more than ``limit`` population standard deviations from their type's mean."""
    return analytics.value_outliers_by_type(_credit(spark, data_dir))


def branch_state_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's percentage of the transactions of each branch state."""
    return analytics.branch_state_type_share(_credit(spark, data_dir), _branch(spark, data_dir))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per TRANSACTION_ID: the latest received version."""
    return analytics.dedupe_transactions(_credit(spark, data_dir))


def card_first_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card, issue date, first and last use, and the days from issue to first use."""
    return analytics.card_first_use(tables.read_table(spark, data_dir, "card_issues"), tables.card_txns(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that were probably charged more than once."""
    return analytics.double_charges(_credit(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers first active in a month, how many were active in each month since."""
    return analytics.customer_retention(tables.card_txns(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions naming a branch or a card that the raw files do not know."""
    return quality.orphan_transactions(
        _credit(spark, data_dir), tables.branches(spark, data_dir), tables.cardholders(spark, data_dir)
    )


def invalid_date_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions whose year, month and day are missing or no real date."""
    return quality.invalid_date_transactions(tables.card_txns(spark, data_dir))


def duplicate_ssn_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSNs held by two or more raw customer rows, with row, distinct-row and card counts."""
    return quality.duplicate_ssn_customers(tables.cardholders(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw transactions failing each check, with the table's row count."""
    return quality.data_quality_summary(
        tables.card_txns(spark, data_dir), tables.branches(spark, data_dir), tables.cardholders(spark, data_dir)
    )


def approx_distinct_cards_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards used at the branches of each state."""
    return approx.approx_distinct_cards_by_state(_credit(spark, data_dir), _branch(spark, data_dir))


def approx_value_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the value per type."""
    return approx.approx_value_quantiles_by_type(_credit(spark, data_dir))


def approx_top_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with at least ``share`` of all transactions and their counts."""
    return approx.approx_top_cards(_credit(spark, data_dir))


def sample_transactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return approx.sample_transactions_by_type(tables.card_txns(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct SSNs active in each year and month."""
    return approx.approx_distinct_customers_by_month(_credit(spark, data_dir))


def approx_customers_for_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated customers of every period of months, from one stored summary per month."""
    summaries = approx.monthly_customer_sketches(_credit(spark, data_dir))
    return approx.approx_customers_for_periods(storage.write_version(summaries, session.new_run_dir(spark, "monthly_customers")))


# ---------------------------------------------------------------------------
# Delivered JSON files
# ---------------------------------------------------------------------------

# Column order of the parsed records of each file kind.
INGEST_COLUMNS = {
    "credit": ["FILE_NAME", "LINE_NO", "BRANCH_CODE", "CREDIT_CARD_NO", "CUST_SSN", "DAY", "MONTH",
               "TRANSACTION_ID", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "YEAR"],
    "customer": ["FILE_NAME", "LINE_NO", "SSN", "CREDIT_CARD_NO", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME",
                 "APT_NO", "STREET_NAME", "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE",
                 "CUST_EMAIL", "LAST_UPDATED"],
    "branch": ["FILE_NAME", "LINE_NO", "BRANCH_CODE", "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY",
               "BRANCH_STATE", "BRANCH_ZIP", "BRANCH_PHONE", "LAST_UPDATED"],
}


def _warehouse(spark: SparkSession, data_dir: str) -> str:
    """The raw tables that all loading jobs of a data folder append to."""
    return session.job_dir(spark, "warehouse", data_dir)


def _ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    warehouse = _warehouse(spark, data_dir)
    load.load_landing_files(tables.landing_lines(spark, data_dir), warehouse, [kind])
    return load.read_raw(spark, warehouse, kind).select(*INGEST_COLUMNS[kind])


def ingest_credit_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction records of the delivered credit files; bad lines set aside."""
    return _ingest(spark, data_dir, "credit")


def ingest_customer_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer records of the delivered customer files; bad lines set aside."""
    return _ingest(spark, data_dir, "customer")


def ingest_branch_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed branch records of the delivered branch files; bad lines set aside."""
    return _ingest(spark, data_dir, "branch")


def load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files that no earlier run has loaded; line counts of all loaded files."""
    return load.load_landing_files(tables.landing_lines(spark, data_dir), _warehouse(spark, data_dir))


# ---------------------------------------------------------------------------
# Whole jobs: curation, publishing, merging
# ---------------------------------------------------------------------------


def curate_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the three raw tables into a new snapshot; rows written and set aside per table."""
    return curate.curate_star_schema(
        tables.cardholders(spark, data_dir),
        tables.branches(spark, data_dir),
        tables.card_txns(spark, data_dir),
        session.new_run_dir(spark, "curated"),
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, then write every standard report to its own folder; rows per report."""
    return publish.publish_reports(
        tables.cardholders(spark, data_dir),
        tables.branches(spark, data_dir),
        tables.card_txns(spark, data_dir),
        session.job_dir(spark, "published", data_dir),
    )


def refresh_from_json_files(spark: SparkSession, data_dir: str, json_dir: str | None = None) -> DataFrame:
    """Bring the curated tables up to date from the .json files in ``json_dir``; spend between states.

    The files are looked for in ``delivered`` below the data folder unless
    another folder is given.
    """
    folder = json_dir or f"{data_dir}/delivered"
    raw = tables.cardholders(spark, data_dir), tables.branches(spark, data_dir), tables.card_txns(spark, data_dir)
    snapshot = refresh.refresh_from_json_files(spark, folder, *raw, session.job_dir(spark, "refreshed", folder))
    credit, branch, customer = (curate.read_curated(spark, snapshot, x) for x in ("credit", "branch", "customer"))
    return analytics.spend_between_states(credit, branch, customer)


def compact_credit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold logged value changes into the stored transaction table and merge its small files; the table as readers see it.

    The first run stores the table as daily files with the logged changes beside it.
    """
    root = session.job_dir(spark, "credit_table", data_dir)
    if not compact.is_stored(spark, root):
        compact.create_table(_credit(spark, data_dir), root, _requests(spark, data_dir, "value_adjustments"))
    compact.compact_table(spark, root)
    return compact.read_table(spark, root)


def _merge_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _credit(spark, data_dir), merge.new_credit_records(_ingest(spark, data_dir, "credit"))


def merge_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated transactions with the delivered credit files upserted by id, as a new version."""
    credit, new_records = _merge_inputs(spark, data_dir)
    return merge.merge_version(new_records, session.new_run_dir(spark, "versions/credit"), credit)


def refresh_monthly_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per type kept current through a merge by recounting only the touched months."""
    credit, new_records = _merge_inputs(spark, data_dir)
    return merge.keep_monthly_type_totals(credit, new_records, session.job_dir(spark, "monthly_type_totals", data_dir))


# ---------------------------------------------------------------------------
# Streaming: the data folder is where new files of a table arrive
# ---------------------------------------------------------------------------


def _txn_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.table_stream(spark, data_dir, "card_txns", tables.CREDIT_SCHEMA)


def stream_ingest_credit_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered transaction JSON lines as a stream, exactly once, bad lines set aside."""
    lines = sinks.table_stream(spark, data_dir, "landing_lines", tables.LANDING_SCHEMA)
    return streaming_jobs.stream_ingest_credit_json(lines, session.job_dir(spark, "streams/ingest_credit", data_dir))


def stream_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and value per transaction type over the transaction stream."""
    return streaming_jobs.stream_totals_by_type(_txn_stream(spark, data_dir), session.job_dir(spark, "streams/totals_by_type", data_dir))


def stream_totals_by_branch_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and value per branch state, the stream joined to the static branch table."""
    return streaming_jobs.stream_totals_by_branch_state(
        _txn_stream(spark, data_dir), _branch(spark, data_dir), session.job_dir(spark, "streams/totals_by_state", data_dir)
    )


def stream_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction id once, its first arrival, from the transaction stream."""
    return streaming_jobs.stream_dedupe_transactions(_txn_stream(spark, data_dir), session.job_dir(spark, "streams/dedupe", data_dir))


def stream_late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions arriving three or more days after their event date, from the stream."""
    return streaming_jobs.stream_late_transactions(_txn_stream(spark, data_dir), session.job_dir(spark, "streams/late", data_dir))


def stream_daily_branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day and branch, counts and values ignoring records seven or more days late."""
    return streaming_jobs.stream_daily_branch_counts(
        _txn_stream(spark, data_dir), session.job_dir(spark, "streams/daily_branch", data_dir)
    )


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of days with many purchases on a card, from the stream."""
    return streaming_jobs.stream_card_bursts(_txn_stream(spark, data_dir), session.job_dir(spark, "streams/card_bursts", data_dir))


def stream_cards_in_two_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards used in several states on one day, from the stream."""
    return streaming_jobs.stream_cards_in_two_states(
        _txn_stream(spark, data_dir), tables.branches(spark, data_dir), session.job_dir(spark, "streams/two_states", data_dir)
    )


# ---------------------------------------------------------------------------
# Identity, segments and forecasts
# ---------------------------------------------------------------------------


def probable_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSNs that probably belong to one person, by almost equal names and addresses."""
    return duplicates.probable_duplicate_customers(tables.cardholders(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """SSNs grouped by shared cards and e-mail addresses, transitively."""
    return identity.customer_identity_clusters(tables.cardholders(spark, data_dir), tables.card_txns(spark, data_dir))


def customer_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending segments of all customers, by spend mix and volume."""
    return segments.customer_spend_segments(_credit(spark, data_dir), tables.cardholders(spark, data_dir))


def monthly_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's transaction count and value per type and branch state."""
    return segments.monthly_spend_forecast(_credit(spark, data_dir), _branch(spark, data_dir))


# ---------------------------------------------------------------------------
# Database: connection details come from the CARDFLOW_JDBC_* variables
# ---------------------------------------------------------------------------


def export_curated_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the curated customer, branch and credit tables to the database; rows written per table."""
    return export.export_curated_to_database(_customer(spark, data_dir), _branch(spark, data_dir), _credit(spark, data_dir))


def load_json_into_database(spark: SparkSession, data_dir: str, json_dir: str | None = None) -> DataFrame:
    """Append the .json files in ``json_dir`` to the database with the columns they have; what the tables then hold.

    The files are looked for in ``delivered`` below the data folder unless
    another folder is given.
    """
    return load_database.load_json_into_database(spark, json_dir or f"{data_dir}/delivered", session.new_run_dir(spark, "database_load"))


def read_credit_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """The database transaction table, read in parallel ranges of TRANSACTION_ID."""
    return export.read_from_database(spark, "credit")


def main_branch_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most used branch, from the three database tables."""
    credit, branch, customer = (export.read_from_database(spark, x) for x in ("credit", "branch", "customer"))
    return analytics.main_branch_by_customer(credit, branch, customer)

