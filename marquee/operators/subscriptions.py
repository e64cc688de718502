"""Newsletter subscribe and unsubscribe requests applied in order.

A request only affects its own address, so requests are grouped by the
normalised address and folded in ``seq`` order with window functions: the
state before a request is known from the address's initial row and the
requests before it (was it ever subscribed, the last action, the genre of the
last subscribe).  No request is handled one at a time on the driver, and a
busy address is split into chunks of sequence numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.expressions import latest_per_key

# Some non-space, non-@ characters, @, more, a dot and more, then the end.
VALID_EMAIL = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"
NO_PREFERENCE = "No preference"
# Span of sequence numbers scanned together for one address (see ``_folded``).
SEQ_CHUNK = 1 << 16


def normalise_email(raw: Column) -> Column:
    """Trimmed of (Unicode) white space and lower-cased."""
    return F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))


def normalise_genre(raw: Column) -> Column:
    return F.when(raw.isNull() | (raw == "") | (raw == NO_PREFERENCE),
                  F.lit(None).cast("string")).otherwise(raw)


def _requests(requests: DataFrame) -> DataFrame:
    email = normalise_email(F.col("email"))
    valid = (F.coalesce(email.rlike(VALID_EMAIL), F.lit(False))
             & F.col("action").isin("subscribe", "unsubscribe"))
    return requests.select("seq", email.alias("email"), normalise_genre(F.col("genre")).alias("genre"),
                           "action", "requested_at", valid.alias("valid"))


def _folded(subscribers: DataFrame, requests: DataFrame,
            chunk: int = SEQ_CHUNK) -> DataFrame:
    """Valid requests with the address state just before and just after each.

    The state before a request needs running values over the address's
    earlier requests: was it ever subscribed, the last action, the genre of
    the last subscribe and the time of the first.  They are computed as a
    two-level prefix scan so that one very busy address is not one task:
    running values within each ``chunk`` of sequence numbers, plus a carry
    from the summaries of the address's earlier chunks.
    """
    initial = subscribers.select(
        F.col("email").alias("__e"), F.lit(True).alias("init_exists"),
        F.col("active").alias("init_active"), F.col("genre_pref").alias("init_genre"),
        F.col("subscribed_at").alias("init_subscribed_at"))
    is_sub = F.col("action") == "subscribe"
    reqs = (_requests(requests).filter(F.col("valid"))
            .withColumn("__chunk", F.floor(F.col("seq") / F.lit(chunk)))
            .withColumn("__sub", is_sub.cast("int"))
            .withColumn("__sub_genre", F.when(is_sub, F.struct(F.col("genre").alias("g")))))
    local = Window.partitionBy("email", "__chunk").orderBy("seq")
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    through = local.rowsBetween(Window.unboundedPreceding, 0)
    scanned = (reqs
               .withColumn("__l_sub", F.max("__sub").over(before))
               .withColumn("__l_action", F.last("action", ignorenulls=True).over(before))
               .withColumn("__l_genre", F.last("__sub_genre", ignorenulls=True).over(before))
               .withColumn("__l_first", F.first(F.when(is_sub, F.col("requested_at")),
                                                ignorenulls=True).over(through)))
    summary = reqs.groupBy("email", "__chunk").agg(
        F.max("__sub").alias("__c_sub"),
        F.max_by("action", "seq").alias("__c_action"),
        F.max_by("__sub_genre", F.when(is_sub, F.col("seq"))).alias("__c_genre"),
        F.min_by("requested_at", F.when(is_sub, F.col("seq"))).alias("__c_first"))
    earlier = Window.partitionBy("email").orderBy("__chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select(
        "email", "__chunk",
        F.max("__c_sub").over(earlier).alias("__k_sub"),
        F.last("__c_action", ignorenulls=True).over(earlier).alias("__k_action"),
        F.last("__c_genre", ignorenulls=True).over(earlier).alias("__k_genre"),
        F.first("__c_first", ignorenulls=True).over(earlier).alias("__k_first"))
    joined = (scanned.join(carry, ["email", "__chunk"], "left")
              .join(initial, F.col("email") == F.col("__e"), "left").drop("__e"))
    init_exists = F.coalesce(F.col("init_exists"), F.lit(False))
    subscribed_before = (F.coalesce(F.col("__l_sub"), F.lit(0))
                         + F.coalesce(F.col("__k_sub"), F.lit(0))) > 0
    last_action = F.coalesce(F.col("__l_action"), F.col("__k_action"))
    last_sub = F.coalesce(F.col("__l_genre"), F.col("__k_genre"))
    folded = (joined
              .withColumn("known_before", init_exists | subscribed_before)
              .withColumn("active_before",
                          F.when(last_action == "subscribe", F.lit(True))
                          .when(last_action == "unsubscribe", F.lit(False))
                          .otherwise(F.coalesce(F.col("init_active"), F.lit(False))))
              .withColumn("genre_before", F.when(last_sub.isNotNull(), last_sub["g"])
                          .otherwise(F.col("init_genre")))
              .withColumn("first_sub_at", F.coalesce(F.col("__k_first"), F.col("__l_first"))))
    outcome = (F.when(is_sub & ~F.col("known_before"), F.lit("new"))
               .when(is_sub & F.col("active_before")
                     & F.col("genre_before").eqNullSafe(F.col("genre")), F.lit("exists"))
               .when(is_sub, F.lit("updated"))
               .when(F.col("known_before"), F.lit("unsubscribed"))
               .otherwise(F.lit("unknown")))
    return folded.select(
        "seq", "email", "action", outcome.alias("outcome"),
        (is_sub | F.col("known_before")).alias("exists_after"),
        is_sub.alias("active_after"),
        F.when(is_sub, F.col("genre")).otherwise(F.col("genre_before")).alias("genre_after"),
        F.when(init_exists, F.col("init_subscribed_at")).otherwise(F.col("first_sub_at"))
        .alias("subscribed_at_after"))


def apply_subscriptions(subscribers: DataFrame, requests: DataFrame,
                        chunk: int = SEQ_CHUNK) -> DataFrame:
    """The outcome of every request: new, exists, updated, unsubscribed, unknown or invalid."""
    folded = _folded(subscribers, requests, chunk).select("seq", F.col("outcome").alias("__o"))
    reqs = _requests(requests)
    return (reqs.join(folded, "seq", "left")
            .select("seq", "email",
                    F.when(F.col("valid"), F.col("__o")).otherwise(F.lit("invalid"))
                    .alias("outcome")))


def subscriber_state(subscribers: DataFrame, requests: DataFrame,
                     chunk: int = SEQ_CHUNK) -> DataFrame:
    """The subscriber table after all requests."""
    folded = _folded(subscribers, requests, chunk)
    last = latest_per_key(folded, ["email"], [F.col("seq").desc()])
    touched = last.filter(F.col("exists_after")).select(
        "email", F.col("genre_after").alias("genre_pref"),
        F.col("subscribed_at_after").alias("subscribed_at"),
        F.col("active_after").alias("active"))
    untouched = subscribers.join(folded.select("email").distinct(), "email", "left_anti").select(
        "email", "genre_pref", "subscribed_at", "active")
    return untouched.unionByName(touched)
