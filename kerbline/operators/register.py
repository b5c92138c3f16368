"""Lookups against the manually maintained lot and slot registers."""

import zoneinfo
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.fields import is_entry
from kerbline.functions.times import local_hour, local_weekday
from kerbline.operators.joins import join_lookup
from kerbline.schemas import SLOT_KEY

UNKNOWN_DISTRICT = "unknown"
UNSPECIFIED_KIND = "unspecified"


def get_lot_capacities(slots: DataFrame) -> DataFrame:
    """Return each registered lot's ``capacity``, the number of distinct slots it has."""
    return slots.groupBy("lot_id").agg(F.count_distinct("slot_id").alias("capacity"))


def get_slot_kinds(slots: DataFrame) -> DataFrame:
    """Return one row per distinct combination of registered slot and ``slot_kind``."""
    kind = F.coalesce("slot_kind", F.lit(UNSPECIFIED_KIND))
    return slots.select(*SLOT_KEY, kind.alias("slot_kind")).distinct()


def with_district(df: DataFrame, lots: DataFrame) -> DataFrame:
    """Add the ``district`` of each row's lot, defaulting to ``unknown`` if none is registered."""
    joined_df = join_lookup(df, lots.select("lot_id", "district"), ["lot_id"])
    return joined_df.fillna({"district": UNKNOWN_DISTRICT})


def with_time_zone(
    df: DataFrame, lots: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Add the ``time_zone`` of each row's lot, using UTC unless the register has an exact IANA name."""
    zone = F.col("time_zone")
    # Spark alone would also accept offsets and abbreviations such as +02:00 or IST.
    is_iana = F.array_contains(F.split(F.lit(_get_iana_timezones()), " "), zone)
    is_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), zone
    ).isNotNull()
    valid_zones = lots.where(is_iana & is_supported).select("lot_id", zone)
    return join_lookup(df, valid_zones, ["lot_id"], drawn_from=drawn_from).fillna(
        {"time_zone": "UTC"}
    )


def get_local_arrivals(events: DataFrame, lots: DataFrame) -> DataFrame:
    """Return each ``ENTRY`` event's ``lot_id``, with ``weekday`` and ``local_hour`` in local time."""
    zone = F.col("time_zone")
    return with_time_zone(
        events.where(is_entry()).select("lot_id", "event_time"), lots
    ).select(
        "lot_id",
        local_weekday("event_time", zone).alias("weekday"),
        local_hour("event_time", zone).alias("local_hour"),
    )


@cache
def _get_iana_timezones() -> str:
    return " ".join(sorted(zoneinfo.available_timezones()))
