"""Account maintenance as batch operators.

The legacy database serves one request per procedure call (insert, phone update, price
update, delete, verify, show details, modify, upsert).  Here a *batch* of
requests is one DataFrame with a unique ``REQUEST_ID`` that orders it, and
every operator returns what calling the procedure once per request, in
``REQUEST_ID`` order, would leave behind.  Inputs are never changed; each
operator returns a new table.

How a batch reduces to joins:

* Overwrites by key keep the request with the largest ``REQUEST_ID`` per key:
  ``max(struct(REQUEST_ID, values...))`` is a hash aggregate with map-side
  partial results, so a hot key never gathers its requests in one place.
* The reduced requests are joined to the table with a left join and a
  *matched* flag, because assigning NULL is legal and ``coalesce`` would
  hide it.
* Names match ignoring case and trailing spaces (``name_key``); a NULL key
  never matches.

The request tables are small next to the tables they change but grow with
them, so Spark's size threshold decides whether a reduced batch (one row per
key) is broadcast or joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions import name_key, now_text
from cardflow.operators.cleaning import CUSTOMER_COLUMNS
from cardflow.operators.table_ops import add_column

# Status messages, spelled as the legacy procedures spell them.
USER_EXISTS = "USER EXISTS"
USER_MISSING = "USER DOES NOT EXISTS"
DETAILS_MISSING = "USER DOES NOT EXIST"
DETAILS_AMBIGUOUS = "MULTIPLE USERS MATCH"
MODIFIED = "Account details updated successfully"
MODIFY_MISSING = "Customer does not exist"
ROW_UPDATED = "ROW UPDATED"
ROW_INSERTED = "ROW INSERTED"

# Columns an upsert overwrites; CUST_STATE is not among them.
UPSERT_COLUMNS = [
    "CREDIT_CARD_NO",
    "CUST_CITY",
    "CUST_COUNTRY",
    "CUST_EMAIL",
    "CUST_PHONE",
    "CUST_ZIP",
    "FIRST_NAME",
    "LAST_NAME",
    "LAST_UPDATED",
    "MIDDLE_NAME",
    "FULL_STREET_ADDRESS",
]


def _latest_per_key(requests: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per non-NULL key, the values of the request with the largest REQUEST_ID."""
    return (
        requests.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct("REQUEST_ID", *columns)).alias("_R"))
        .withColumn("_MATCHED", F.lit(True))
    )


def _overwrite(customer: DataFrame, latest: DataFrame, key: str, columns: list[str]) -> DataFrame:
    # One row per requested key: broadcast when the batch is small, so the
    # table keeps its layout and is not shuffled for the update.
    joined = customer.join(latest, key, "left")
    matched = F.col("_MATCHED").isNotNull()
    new_values = {c: F.when(matched, F.col(f"_R.{c}")).otherwise(F.col(c)) for c in columns}
    return joined.withColumns(new_values).select(*customer.columns)


def _existing_ssns(customer: DataFrame, requests: DataFrame) -> DataFrame:
    """The requested SSNs that the table holds, with a found flag.

    The table is first restricted to the requested SSNs with a semi join,
    whose small side Spark can broadcast, so the large table is filtered
    where it is read instead of being shuffled whole for a distinct.
    """
    asked = requests.select("SSN").where(F.col("SSN").isNotNull()).distinct()
    held = customer.select("SSN").join(asked, "SSN", "left_semi")
    return held.distinct().withColumn("_FOUND", F.lit(True))


def stamped(requests: DataFrame, now: str | None = None) -> DataFrame:
    """Requests that come without LAST_UPDATED get the current time as text, or ``now``."""
    if "LAST_UPDATED" in requests.columns:
        return requests
    return add_column(requests, "LAST_UPDATED", now_text() if now is None else now)


def insert_customers(customer: DataFrame, requests: DataFrame, now: str | None = None) -> DataFrame:
    """Append every request as a customer row, with no duplicate check."""
    return customer.unionByName(stamped(requests, now).select(*customer.columns))


def update_phones(customer: DataFrame, requests: DataFrame) -> DataFrame:
    """Set CUST_PHONE on every row of each requested SSN; the last request wins."""
    latest = _latest_per_key(requests, "SSN", ["CUST_PHONE"])
    return _overwrite(customer, latest, "SSN", ["CUST_PHONE"])


def modify_accounts(customer: DataFrame, requests: DataFrame) -> DataFrame:
    """Set CUST_EMAIL and CUST_PHONE on every row of each requested SSN; the last request wins."""
    latest = _latest_per_key(requests, "SSN", ["CUST_EMAIL", "CUST_PHONE"])
    return _overwrite(customer, latest, "SSN", ["CUST_EMAIL", "CUST_PHONE"])


def _ssn_status(customer: DataFrame, requests: DataFrame, found: str, missing: str) -> DataFrame:
    joined = requests.select("REQUEST_ID", "SSN").join(_existing_ssns(customer, requests), "SSN", "left")
    message = F.when(F.col("_FOUND").isNotNull(), F.lit(found)).otherwise(F.lit(missing))
    return joined.select("REQUEST_ID", message.alias("MESSAGE"))


def modify_accounts_status(customer: DataFrame, requests: DataFrame) -> DataFrame:
    """Per edit request: updated, or the customer does not exist."""
    return _ssn_status(customer, requests, MODIFIED, MODIFY_MISSING)


def verify_customers(customer: DataFrame, requests: DataFrame) -> DataFrame:
    """Per lookup request: whether a customer with that SSN exists."""
    return _ssn_status(customer, requests, USER_EXISTS, USER_MISSING)


def adjust_transaction_values(credit: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each transaction's whole-unit increments to its value, exactly in cents.

    Increments add up, so they are summed per id first; one NULL increment
    makes the value NULL, which a plain ``sum`` would hide.
    """
    increments = (
        requests.where(F.col("TRANSACTION_ID").isNotNull())
        .groupBy("TRANSACTION_ID")
        .agg(
            F.sum(F.col("INCREMENT").cast("decimal(20,0)")).alias("_INC"),
            (F.count(F.lit(1)) == F.count("INCREMENT")).alias("_ALL_PRESENT"),
        )
    )
    joined = credit.join(increments, "TRANSACTION_ID", "left")
    adjusted = (F.col("TRANSACTION_VALUE").cast("decimal(24,2)") + F.col("_INC")).cast("double")
    new_value = (
        F.when(F.col("_ALL_PRESENT").isNull(), F.col("TRANSACTION_VALUE"))
        .when(F.col("_ALL_PRESENT"), adjusted)
        .otherwise(F.lit(None).cast("double"))
    )
    return joined.withColumn("TRANSACTION_VALUE", new_value).select(*credit.columns)


def _match_key(column: str, exact: bool) -> Column:
    return F.col(column) if exact else name_key(column)


def delete_customers(customer: DataFrame, requests: DataFrame, exact: bool = False) -> DataFrame:
    """Remove every customer whose first name matches a closure request.

    Names match ignoring case and trailing spaces; ``exact=True`` compares
    them as stored.  The requested names (a distinct set, bounded by the
    names people have) stay under Spark's broadcast threshold, so the customer
    table, whose first names are strongly skewed, is not shuffled by name.
    """
    keys = requests.select(_match_key("FIRST_NAME", exact).alias("_K")).where(F.col("_K").isNotNull()).distinct()
    return (
        customer.withColumn("_K", _match_key("FIRST_NAME", exact))
        .join(keys, "_K", "left_anti")
        .select(*customer.columns)
    )


def _detail_lines(c: str) -> Column:
    def f(name: str) -> Column:
        return F.col(f"{c}.{name}")

    return F.array(
        F.concat(F.lit("Customer Name is: "), f("FIRST_NAME"), F.lit(" "), f("MIDDLE_NAME"), F.lit(" "), f("LAST_NAME")),
        F.concat(
            F.lit("Customer Address is: "),
            f("FULL_STREET_ADDRESS"),
            F.lit(" "),
            f("CUST_CITY"),
            F.lit(" , "),
            f("CUST_STATE"),
            F.lit(" "),
            f("CUST_ZIP"),
        ),
        F.concat(F.lit("Customer Email Address is: "), f("CUST_EMAIL")),
        F.concat(F.lit("Customer Phone Number is: "), f("CUST_PHONE")),
        F.concat(F.lit("Customer Credit Card Number is: "), f("CREDIT_CARD_NO")),
    )


def account_details(customer: DataFrame, requests: DataFrame, exact: bool = False) -> DataFrame:
    """Per name lookup, the five account-detail lines, or one message.

    The customers of each requested name pair are reduced to their number and
    one of them (the only one when the number is one) before the requests are
    joined, so a common name adds one row per request.  ``posexplode`` numbers
    the lines.
    Names match ignoring case and trailing spaces, or as stored with
    ``exact=True``.
    """
    fields = ["FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "FULL_STREET_ADDRESS", "CUST_CITY", "CUST_STATE", "CUST_ZIP",
              "CUST_EMAIL", "CUST_PHONE", "CREDIT_CARD_NO"]
    people = customer.select(
        _match_key("FIRST_NAME", exact).alias("_FK"), _match_key("LAST_NAME", exact).alias("_LK"), F.struct(*fields).alias("_C")
    ).where(F.col("_FK").isNotNull() & F.col("_LK").isNotNull())
    asked = requests.select(
        "REQUEST_ID", _match_key("FIRST_NAME", exact).alias("_FK"), _match_key("LAST_NAME", exact).alias("_LK")
    )
    # Customers are first cut down to the requested name pairs with a
    # semi join whose small side Spark can broadcast, so the table is filtered
    # where it is read rather than shuffled by names, which are skewed.
    pairs = asked.select("_FK", "_LK").where(F.col("_FK").isNotNull() & F.col("_LK").isNotNull()).distinct()
    people = people.join(pairs, ["_FK", "_LK"], "left_semi")
    per_pair = people.groupBy("_FK", "_LK").agg(F.count("_C").alias("_N"), F.max("_C").alias("_C"))
    matches = asked.join(per_pair, ["_FK", "_LK"], "left")
    per_request = matches.groupBy("REQUEST_ID").agg(F.coalesce(F.sum("_N"), F.lit(0)).alias("_N"), F.max("_C").alias("_C"))
    lines = (
        F.when(F.col("_N") == 1, _detail_lines("_C"))
        .when(F.col("_N") == 0, F.array(F.lit(DETAILS_MISSING)))
        .otherwise(F.array(F.lit(DETAILS_AMBIGUOUS)))
    )
    exploded = per_request.select("REQUEST_ID", F.posexplode(lines).alias("_POS", "ACCOUNT_DETAILS"))
    return exploded.select("REQUEST_ID", (F.col("_POS") + 1).cast("int").alias("LINE_NO"), "ACCOUNT_DETAILS")


def upsert_customers(customer: DataFrame, requests: DataFrame, write_email: bool = True, now: str | None = None) -> DataFrame:
    """Overwrite customers by SSN or insert them, as sequential upserts would.

    An existing SSN's rows carry its last request (their CUST_STATE is kept);
    a new SSN gets one row with its last request and a NULL state; a NULL
    SSN never matches, so each such request inserts its own row.  With
    ``write_email=False`` the e-mail is taken but not stored, as the
    legacy procedure behaves: updated rows keep theirs, inserted rows get
    NULL.
    """
    requests = stamped(requests, now)
    if not write_email:
        requests = requests.withColumn("CUST_EMAIL", F.lit(None).cast("string"))
    written = UPSERT_COLUMNS if write_email else [c for c in UPSERT_COLUMNS if c != "CUST_EMAIL"]
    latest = _latest_per_key(requests, "SSN", UPSERT_COLUMNS)
    updated = _overwrite(customer, latest, "SSN", written)
    new_ssns = latest.join(_existing_ssns(customer, latest), "SSN", "left_anti")
    inserted = new_ssns.select(
        *[F.col(f"_R.{c}").alias(c) for c in UPSERT_COLUMNS], "SSN", F.lit(None).cast("string").alias("CUST_STATE")
    )
    null_ssn = requests.where(F.col("SSN").isNull()).select(
        *UPSERT_COLUMNS, "SSN", F.lit(None).cast("string").alias("CUST_STATE")
    )
    return updated.unionByName(inserted.select(*customer.columns)).unionByName(null_ssn.select(*customer.columns))


def upsert_customers_status(customer: DataFrame, requests: DataFrame) -> DataFrame:
    """Per upsert request: ROW UPDATED if the SSN is held by a customer or an earlier request."""
    first_request = (
        requests.where(F.col("SSN").isNotNull()).groupBy("SSN").agg(F.min("REQUEST_ID").alias("_FIRST"))
    )
    joined = (
        requests.select("REQUEST_ID", "SSN")
        .join(first_request, "SSN", "left")
        .join(_existing_ssns(customer, requests), "SSN", "left")
    )
    updated = F.col("SSN").isNotNull() & (F.col("_FOUND").isNotNull() | (F.col("REQUEST_ID") > F.col("_FIRST")))
    message = F.when(updated, F.lit(ROW_UPDATED)).otherwise(F.lit(ROW_INSERTED))
    return joined.select("REQUEST_ID", message.alias("MESSAGE"))


# ---------------------------------------------------------------------------
# One day's mixed requests in one global order
# ---------------------------------------------------------------------------


# Width of the ranges of REQUEST_ID that split the requests of a common first name.
IDS_PER_RANGE = 100_000


def _closures(closure_requests: DataFrame) -> DataFrame:
    return closure_requests.select(F.col("REQUEST_ID").alias("_CID"), name_key("FIRST_NAME").alias("_K")).where(
        F.col("_K").isNotNull()
    )


def _kill_times(upserts: DataFrame, closures: DataFrame) -> DataFrame:
    """Per upsert (by REQUEST_ID) with a later closure for its first name: the first such closure.

    A window over both kinds of request finds it, without pairing them.  The
    requests of a common name are split into ranges of REQUEST_ID; where an
    upsert's own range has no later closure, the first one of the ranges after
    it counts.
    """
    named = upserts.select(name_key("FIRST_NAME").alias("_K"), "REQUEST_ID", F.lit(None).cast("long").alias("_CID"))
    requests = (
        named.where(F.col("_K").isNotNull())
        .unionByName(closures.select("_K", F.col("_CID").alias("REQUEST_ID"), "_CID"))
        .withColumn("_RANGE", F.floor(F.col("REQUEST_ID") / IDS_PER_RANGE))
    )
    # Latest first, so the smallest closure id seen so far is the next closure.
    latest_first = Window.partitionBy("_K", "_RANGE").orderBy(F.desc("REQUEST_ID"), F.asc_nulls_first("_CID"))
    in_range = F.min("_CID").over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later_ranges = Window.partitionBy("_K").orderBy(F.desc("_RANGE")).rowsBetween(Window.unboundedPreceding, -1)
    after_range = (
        requests.groupBy("_K", "_RANGE")
        .agg(F.min("_CID").alias("_FIRST"))
        .select("_K", "_RANGE", F.min("_FIRST").over(later_ranges).alias("_AFTER"))
    )
    return (
        requests.withColumn("_NEXT", in_range)
        .where(F.col("_CID").isNull())
        .join(after_range, ["_K", "_RANGE"])
        .groupBy("REQUEST_ID")
        .agg(F.min(F.coalesce("_NEXT", "_AFTER")).alias("_KILL_AT"))
        .where(F.col("_KILL_AT").isNotNull())
    )


def _maintenance_facts(customer: DataFrame, upserts: DataFrame, closure_requests: DataFrame) -> dict[str, DataFrame]:
    """The per-SSN facts that decide the outcome of a mixed batch.

    * ``timeline``: each upsert with an SSN, the SSN's next upsert, the first
      later closure for its first name (``_KILL_AT``) and whether that
      closure comes before the next upsert (``_CLOSED``).
    * ``per_ssn``: first upsert, last upsert (with its values) and whether
      the SSN's rows were closed before its last upsert (``_BROKEN``).
    * ``originals``: the table's rows with the first closure for their name
      (``_DIES``) and the SSN's facts.
    * ``at_first``: per SSN, how many original rows live to see its first upsert.
    """
    closures = _closures(closure_requests)
    first_closure = closures.groupBy("_K").agg(F.min("_CID").alias("_DIES"))
    kills = _kill_times(upserts, closures)
    w = Window.partitionBy("SSN").orderBy("REQUEST_ID")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    timeline = (
        upserts.where(F.col("SSN").isNotNull())
        .join(kills, "REQUEST_ID", "left")
        .withColumn("_NEXT", F.lead("REQUEST_ID").over(w))
        .withColumn(
            "_CLOSED", F.col("_KILL_AT").isNotNull() & (F.col("_NEXT").isNull() | (F.col("_KILL_AT") < F.col("_NEXT")))
        )
        .withColumn("_CLOSED_BEFORE", F.coalesce(F.max(F.col("_CLOSED").cast("int")).over(earlier), F.lit(0)) == 1)
        .withColumn("_IS_FIRST", F.row_number().over(w) == 1)
    )
    per_ssn = timeline.groupBy("SSN").agg(
        F.min("REQUEST_ID").alias("_U_FIRST"),
        F.max(F.struct("REQUEST_ID", "_CLOSED", *UPSERT_COLUMNS)).alias("_LAST"),
        F.max(F.when(F.col("_NEXT").isNotNull() & F.col("_CLOSED"), F.lit(1))).isNotNull().alias("_BROKEN"),
    )
    # How many of an upserted SSN's rows live to see its first upsert: an
    # aggregate over just the rows of upserted SSNs (a semi join with the
    # per-SSN table), so a hot SSN is combined map-side, never one big group.
    alive_at_first = F.col("_DIES").isNull() | (F.col("_DIES") > F.col("_U_FIRST"))
    at_first = (
        customer.select("SSN", name_key("FIRST_NAME").alias("_K"))
        .join(per_ssn.select("SSN", "_U_FIRST"), "SSN", "inner")
        .join(first_closure, "_K", "left")
        .where(alive_at_first)
        .groupBy("SSN")
        .agg(F.count(F.lit(1)).alias("_N_AT_FIRST"))
    )
    # Every row with the first closure for its name and its SSN's facts.
    originals = (
        customer.withColumn("_K", name_key("FIRST_NAME"))
        .join(first_closure, "_K", "left")
        .join(per_ssn, "SSN", "left")
        .join(at_first, "SSN", "left")
        .withColumn("_HAS_UPSERT", F.col("_U_FIRST").isNotNull())
        .withColumn("_AT_FIRST", F.col("_HAS_UPSERT") & alive_at_first)
    )
    null_ssn = upserts.where(F.col("SSN").isNull()).join(kills, "REQUEST_ID", "left")
    return {
        "closures": closures,
        "timeline": timeline,
        "per_ssn": per_ssn,
        "originals": originals,
        "at_first": at_first,
        "null_ssn": null_ssn,
    }


def apply_account_maintenance(
    customer: DataFrame,
    upserts: DataFrame,
    phone_updates: DataFrame,
    account_edits: DataFrame,
    closure_requests: DataFrame,
) -> DataFrame:
    """The customer table after one day's upserts, phone updates, edits and closures.

    All four request tables share one ``REQUEST_ID`` order and each request
    has its single-call meaning.  Rather than replaying them one by one, the
    final table follows from a few facts per SSN, each a join, window or
    aggregate:

    * An original row dies at the first closure for its first name, unless an
      upsert renames it first.
    * From its first upsert on, all live rows of an SSN carry the same values,
      so they live and die together: they die when a closure for the current
      first name comes before the SSN's next upsert, and that next upsert then
      inserts a single fresh row (with a NULL state).
    * Phone updates and edits only change live rows, and an upsert overwrites
      both fields, so the final phone and email are those of the latest event
      after the SSN's last upsert.
    """
    facts = _maintenance_facts(customer, upserts, closure_requests)
    per_ssn, originals = facts["per_ssn"], facts["originals"]
    survives_end = ~F.col("_LAST._CLOSED")

    # Original rows that are still there: untouched by upserts and never
    # closed, or part of an SSN whose rows lived from its first upsert to
    # the end (they carry the last upsert's values and keep their state).
    keeps_originals = F.col("_N_AT_FIRST").isNotNull() & ~F.col("_BROKEN")
    untouched = ~F.col("_HAS_UPSERT") & F.col("_DIES").isNull()
    renamed = F.col("_AT_FIRST") & keeps_originals & survives_end
    kept_originals = originals.where(untouched | renamed).withColumns(
        {c: F.when(F.col("_HAS_UPSERT"), F.col(f"_LAST.{c}")).otherwise(F.col(c)) for c in UPSERT_COLUMNS}
    )
    # SSNs whose rows were closed at some point (or that had none) and whose
    # last upsert's row is still there: one fresh row each, state NULL.
    fresh = (
        per_ssn.join(facts["at_first"], "SSN", "left")
        .where(~(F.col("_N_AT_FIRST").isNotNull() & ~F.col("_BROKEN")) & survives_end)
        .select("SSN", *[F.col(f"_LAST.{c}").alias(c) for c in UPSERT_COLUMNS])
        .withColumn("CUST_STATE", F.lit(None).cast("string"))
    )
    kept = kept_originals.select(*CUSTOMER_COLUMNS).unionByName(fresh.select(*CUSTOMER_COLUMNS))

    # Latest phone and email set after the SSN's last upsert.
    phone_events = phone_updates.select("SSN", "REQUEST_ID", "CUST_PHONE").unionByName(
        account_edits.select("SSN", "REQUEST_ID", "CUST_PHONE")
    )
    email_events = account_edits.select("SSN", "REQUEST_ID", "CUST_EMAIL")
    last_upsert = per_ssn.select("SSN", F.col("_LAST.REQUEST_ID").alias("_AFTER"))

    def latest_after(events: DataFrame, column: str) -> DataFrame:
        return (
            events.where(F.col("SSN").isNotNull())
            .join(last_upsert, "SSN", "left")
            .where(F.col("_AFTER").isNull() | (F.col("REQUEST_ID") > F.col("_AFTER")))
            .groupBy("SSN")
            .agg(F.max(F.struct("REQUEST_ID", column)).alias(f"_NEW_{column}"))
        )

    def overlay(column: str) -> Column:
        new = F.col(f"_NEW_{column}")
        return F.when(new.isNotNull(), new.getField(column)).otherwise(F.col(column))

    overlaid = (
        kept.join(latest_after(phone_events, "CUST_PHONE"), "SSN", "left")
        .join(latest_after(email_events, "CUST_EMAIL"), "SSN", "left")
        .withColumns({"CUST_PHONE": overlay("CUST_PHONE"), "CUST_EMAIL": overlay("CUST_EMAIL")})
        .select(*CUSTOMER_COLUMNS)
    )

    # Upserts without an SSN insert a row each; it lives unless a later closure names it.
    null_rows = facts["null_ssn"].where(F.col("_KILL_AT").isNull()).select(
        *UPSERT_COLUMNS, "SSN", F.lit(None).cast("string").alias("CUST_STATE")
    )
    return overlaid.unionByName(null_rows.select(*CUSTOMER_COLUMNS))


# Messages of the mixed batch, by request kind.
PHONE_OR_EDIT_APPLIED = MODIFIED
PHONE_OR_EDIT_MISSING = MODIFY_MISSING
ROWS_DELETED = "rows removed"
# Larger than any request id: "never closed".
_NEVER = 2**63 - 1


def apply_account_maintenance_status(
    customer: DataFrame,
    upserts: DataFrame,
    phone_updates: DataFrame,
    account_edits: DataFrame,
    closure_requests: DataFrame,
) -> DataFrame:
    """One status row per request of the mixed batch: REQUEST_ID, REQUEST_KIND, MESSAGE, ROWS_REMOVED.

    * upsert: ``ROW UPDATED`` if a row with its SSN is alive at that moment,
      else ``ROW INSERTED``;
    * phone and edit: applied, or the customer does not exist at that moment;
    * closure: ``rows removed``, with their number, which is NULL for other requests.

    Whether an SSN is alive at a request comes from the latest upsert before
    it, found with a window over the SSN's requests in order (no pairing of
    requests), and that upsert's first later closure.
    """
    facts = _maintenance_facts(customer, upserts, closure_requests)
    timeline, originals, at_first = facts["timeline"], facts["originals"], facts["at_first"]

    # Upserts: the first sees the original rows that survived until it; a later
    # one sees the rows of the previous upsert unless they were closed before it.
    prev_closed = F.lag("_CLOSED").over(Window.partitionBy("SSN").orderBy("REQUEST_ID"))
    upsert_alive = (
        timeline.join(at_first, "SSN", "left")
        .withColumn("_PREV_CLOSED", prev_closed)
        .withColumn(
            "_ALIVE", F.when(F.col("_IS_FIRST"), F.col("_N_AT_FIRST").isNotNull()).otherwise(~F.col("_PREV_CLOSED"))
        )
    )
    upsert_status = upsert_alive.select(
        "REQUEST_ID",
        F.lit("upsert").alias("REQUEST_KIND"),
        F.when(F.col("_ALIVE"), F.lit(ROW_UPDATED)).otherwise(F.lit(ROW_INSERTED)).alias("MESSAGE"),
    ).unionByName(
        facts["null_ssn"].select("REQUEST_ID", F.lit("upsert").alias("REQUEST_KIND"), F.lit(ROW_INSERTED).alias("MESSAGE"))
    )

    # Phone updates and edits: the latest upsert before each, by a window over
    # the SSN's upserts and events in request order.
    events = phone_updates.select("REQUEST_ID", "SSN", F.lit("phone").alias("REQUEST_KIND")).unionByName(
        account_edits.select("REQUEST_ID", "SSN", F.lit("edit").alias("REQUEST_KIND"))
    )
    marks = timeline.select(
        "REQUEST_ID", "SSN", F.lit("upsert").alias("REQUEST_KIND"), F.coalesce("_KILL_AT", F.lit(_NEVER)).alias("_KILL")
    )
    before = Window.partitionBy("SSN").orderBy("REQUEST_ID").rowsBetween(Window.unboundedPreceding, -1)
    merged = (
        events.where(F.col("SSN").isNotNull())
        .withColumn("_KILL", F.lit(None).cast("long"))
        .unionByName(marks)
        .withColumn("_PREV_KILL", F.last("_KILL", ignorenulls=True).over(before))
        .where(F.col("REQUEST_KIND") != "upsert")
    )
    last_death = originals.groupBy("SSN").agg(F.max(F.coalesce("_DIES", F.lit(_NEVER))).alias("_LAST_DEATH"))
    event_alive = merged.join(last_death, "SSN", "left").withColumn(
        "_ALIVE",
        F.when(F.col("_PREV_KILL").isNotNull(), F.col("_PREV_KILL") > F.col("REQUEST_ID")).otherwise(
            F.coalesce(F.col("_LAST_DEATH") > F.col("REQUEST_ID"), F.lit(False))
        ),
    )
    event_status = event_alive.select(
        "REQUEST_ID",
        "REQUEST_KIND",
        F.when(F.col("_ALIVE"), F.lit(PHONE_OR_EDIT_APPLIED)).otherwise(F.lit(PHONE_OR_EDIT_MISSING)).alias("MESSAGE"),
    ).unionByName(
        events.where(F.col("SSN").isNull()).select(
            "REQUEST_ID", "REQUEST_KIND", F.lit(PHONE_OR_EDIT_MISSING).alias("MESSAGE")
        )
    )

    # Closures: rows removed, counted per killing closure.
    early_deaths = originals.where(
        F.col("_DIES").isNotNull() & (~F.col("_HAS_UPSERT") | (F.col("_DIES") < F.col("_U_FIRST")))
    ).select(F.col("_DIES").alias("_CID"), F.lit(1).cast("long").alias("_N"))
    unit_size = F.when(F.col("_N_AT_FIRST").isNotNull() & ~F.col("_CLOSED_BEFORE"), F.col("_N_AT_FIRST")).otherwise(1)
    unit_deaths = (
        timeline.where(F.col("_CLOSED"))
        .join(at_first, "SSN", "left")
        .select(F.col("_KILL_AT").alias("_CID"), unit_size.cast("long").alias("_N"))
    )
    null_deaths = facts["null_ssn"].where(F.col("_KILL_AT").isNotNull()).select(
        F.col("_KILL_AT").alias("_CID"), F.lit(1).cast("long").alias("_N")
    )
    removed = early_deaths.unionByName(unit_deaths).unionByName(null_deaths).groupBy("_CID").agg(F.sum("_N").alias("_N"))
    closure_status = closure_requests.select("REQUEST_ID").join(
        removed, F.col("REQUEST_ID") == F.col("_CID"), "left"
    ).select(
        "REQUEST_ID",
        F.lit("closure").alias("REQUEST_KIND"),
        F.lit(ROWS_DELETED).alias("MESSAGE"),
        F.coalesce(F.col("_N"), F.lit(0)).alias("ROWS_REMOVED"),
    )
    others = upsert_status.unionByName(event_status).withColumn("ROWS_REMOVED", F.lit(None).cast("long"))
    return others.unionByName(closure_status)
