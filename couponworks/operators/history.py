"""Point-in-time user and merchant history features as of each coupon's receipt date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponworks.functions.dates import to_day
from couponworks.functions.text import is_present
from couponworks.operators.redemptions import get_receipts
from couponworks.operators.skew import has_hot_key
from couponworks.operators.tables import union_tables, union_with_source
from couponworks.sources.schemas import OFFLINE_TEST
from couponworks.workspace import materialize

_EVENTS = ("receipts", "redemptions")
ENTITIES = ("user", "merchant")
RATE_COLUMNS = tuple(f"{entity}_rate" for entity in ENTITIES)
COUNT_COLUMNS = tuple(f"{entity}_{event}" for entity in ENTITIES for event in _EVENTS)


def build_daily_history(
    past: DataFrame, new: DataFrame, users: Column | None = None
) -> DataFrame:
    """Count ``receipts`` and ``redemptions`` per user and merchant before each receipt date.

    Only ``past`` receipts are counted, and a redemption counts only after its date of use. ``new``
    contributes additional lookup dates. Both inputs are exploded into events and aggregated by day,
    so each window partition has one row per day and no self-join is needed. ``users`` is an optional
    predicate on ``user_id`` that selects the users to include; the default is all users.
    """
    user_id = F.col("user_id") if users is None else F.when(users, F.col("user_id"))
    event_days = F.array("received_on", F.when(F.col("redeemed"), F.col("used_on")))
    events = _union_receipts(past, new).select(
        (F.col("source") == "train").alias("is_past"),
        F.posexplode(F.array(user_id, "merchant_id")).alias("party", "id"),
        F.posexplode(event_days).alias("event", "day"),
    )
    is_receipt = F.col("event") == 0
    daily_counts = (
        events.filter(is_present("id") & F.col("day").isNotNull())
        .groupBy("party", "id", "day")
        .agg(
            F.count_if(is_receipt & F.col("is_past")).alias("receipts"),
            F.count_if(~is_receipt).alias("redemptions"),
            F.bool_or(is_receipt).alias("is_asked"),
        )
    )
    entity_window = Window.partitionBy("party", "id").orderBy("day")
    prior_counts = {
        name: F.sum(name).over(entity_window) - F.col(name) for name in _EVENTS
    }
    # Materialize so both joins reuse the history and Spark can split skewed partitions on the other side.
    return materialize(
        daily_counts.withColumns(prior_counts).filter("is_asked").drop("is_asked")
    )


def add_history_counts(
    log: DataFrame, history: DataFrame, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for ``entities``; counts are null for missing IDs and non-receipt rows."""
    enriched = log.withColumn(
        "day", F.when(is_present("coupon_id"), to_day("date_received"))
    )
    for entity in entities:
        entity_index = ENTITIES.index(entity)
        rename_map = {name: f"{entity}_{name}" for name in ("id", *_EVENTS)}
        entity_history = (
            history.filter(F.col("party") == entity_index)
            .drop("party")
            .withColumnsRenamed(rename_map)
        )
        enriched = enriched.join(entity_history, [f"{entity}_id", "day"], "left")
    return enriched.select(
        *log.columns, *(f"{entity}_{name}" for entity in entities for name in _EVENTS)
    )


def add_history_rates(log: DataFrame, history: DataFrame) -> DataFrame:
    """Add Laplace-smoothed ``RATE_COLUMNS``: (redemptions + 1) / (receipts + 2), or 0.5 with no history."""

    def smoothed_rate(entity: str) -> Column:
        receipt_count, redemption_count = (
            F.zeroifnull(f"{entity}_{event}") for event in _EVENTS
        )
        return (redemption_count + 1) / (receipt_count + 2)

    return (
        add_history_counts(log, history)
        .withColumns(dict(zip(RATE_COLUMNS, map(smoothed_rate, ENTITIES))))
        .drop(*COUNT_COLUMNS)
    )


def history_features(past: DataFrame, new: DataFrame) -> DataFrame:
    """Return labeled past (``train``) and unlabeled new (``test``) receipts with history counts.

    Users rarely have multiple receipts on one day, so a daily history of all users would be about
    as large as the receipts table. Only merchants and hot-key users are therefore joined to the
    daily history. Counts for the remaining users are computed with a window partitioned by user.
    """
    receipt_user_ids = union_tables(
        log.filter(is_present("coupon_id")).select("user_id") for log in (past, new)
    )
    is_hot_user = has_hot_key(receipt_user_ids, "user_id")
    history = build_daily_history(past, new, users=is_hot_user)
    receipts = _union_receipts(past, new).select(
        *OFFLINE_TEST.names,
        F.when(F.col("source") == "train", F.col("redeemed").cast("int")).alias(
            "label"
        ),
        F.when(F.col("redeemed"), F.col("used_on")).alias("redeemed_on"),
    )
    regular_user_receipts = _add_user_counts(receipts.filter(~is_hot_user))
    hot_user_receipts = add_history_counts(
        receipts.filter(is_hot_user), history, ["user"]
    )
    receipts = add_history_counts(
        regular_user_receipts.unionByName(hot_user_receipts), history, ["merchant"]
    )
    source = F.when(F.col("label").isNull(), "test").otherwise("train")
    return receipts.select(
        source.alias("source"), *OFFLINE_TEST.names, *COUNT_COLUMNS, "label"
    )


def _add_user_counts(rows: DataFrame) -> DataFrame:
    """Add the two user ``COUNT_COLUMNS`` using a window over prior days.

    ``rows`` must contain all receipts for each included user, with labels only on past receipts.
    """
    event_days = F.array(
        F.unix_date(to_day("date_received")), F.unix_date("redeemed_on")
    )
    # Repartition before exploding so a receipt and its redemption are shuffled as a single row.
    events = (
        rows.repartition("user_id")
        .select("*", F.posexplode(event_days).alias("is_redemption", "day"))
        .filter(F.col("day").isNotNull())
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    prior_days_window = user_window.rangeBetween(Window.unboundedPreceding, -1)
    redemption_count = F.zeroifnull(F.sum("is_redemption").over(prior_days_window))
    receipt_count = F.count("label").over(prior_days_window) - redemption_count
    events_with_counts = events.withColumns(
        {
            "user_receipts": F.when(is_present("user_id"), receipt_count),
            "user_redemptions": F.when(is_present("user_id"), redemption_count),
        }
    )
    return events_with_counts.filter(F.col("is_redemption") == 0).drop(
        "is_redemption", "day"
    )


def _union_receipts(past: DataFrame, new: DataFrame) -> DataFrame:
    null_date_used = F.lit(None).cast("string").alias("date_used")
    logs = {
        "train": past.select(*OFFLINE_TEST.names, "date_used"),
        "test": new.select(*OFFLINE_TEST.names, null_date_used),
    }
    return get_receipts(union_with_source(logs, "source"))
