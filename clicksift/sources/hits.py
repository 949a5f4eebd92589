"""Site hit tables: flattening, cart flags and the lookback window.

Collectors deliver one table per site with the interesting fields nested in a
tenant struct. :class:`HitFields` names the paths once; :func:`flatten_hits`
turns any site's table into the canonical hit row

    site, event_id, visitor_id, ts, event_type, page_url, useragent, referrer,
    cart_add_flag

Field names resolve case-insensitively (Spark's default), so one site's
``Device`` struct and another's ``device`` need no special casing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Site name -> table name of the three sites a deployment collects.
SITE_TABLES = {"web": "web_hits", "app": "app_hits", "partner": "partner_hits"}


# The columns of a canonical hit.
HIT_COLUMNS = ("site", "event_id", "visitor_id", "ts", "event_type", "page_url", "useragent", "referrer", "cart_add_flag")


@dataclass(frozen=True)
class HitFields:
    """Where each canonical field lives in a raw hit table."""

    namespace: str = "_ridgeline"
    event_id: str = "hit_id"
    ts: str = "timestamp"
    event_type: str = "eventtype"
    visitor_id: str = "id"
    useragent: str = "device.useragent"
    page_url: str = "pagedetails.full_url"
    referrer: str = "pagedetails.dom_referrer"
    cart_add: str = "events.events_cartadd"

    def nested(self, field: str) -> str:
        return f"{self.namespace}.{field}"

    @property
    def useragent_path(self) -> str:
        return self.nested(self.useragent)

    @property
    def visitor_path(self) -> str:
        return self.nested(self.visitor_id)

    @property
    def cart_path(self) -> str:
        return self.nested(self.cart_add)


DEFAULT_FIELDS = HitFields()


def field_type(df: DataFrame, path: str) -> T.DataType:
    """Spark type of a (nested) field, resolved without reading data."""
    return df.select(F.col(path)).schema.fields[0].dataType


def cart_flag(df: DataFrame, path: str = DEFAULT_FIELDS.cart_path) -> Column:
    """Cart-add flag as a non-null boolean, compared according to the field's
    type: a boolean is taken as is, an integer is true when it equals 1 and a
    string only when it is exactly ``'true'``. Null is false."""
    dtype = field_type(df, path)
    col = F.col(path)
    if isinstance(dtype, T.BooleanType):
        flag = col
    elif isinstance(dtype, T.IntegralType):
        flag = col == F.lit(1)
    elif isinstance(dtype, T.StringType):
        flag = col == F.lit("true")
    else:
        raise TypeError(f"unsupported cart-add field type {dtype.simpleString()} at {path}")
    return F.coalesce(flag, F.lit(False))


def flatten_hits(raw: DataFrame, site: str | None = None,
                 fields: HitFields = DEFAULT_FIELDS, extra: tuple[str, ...] = ()) -> DataFrame:
    """One canonical row per raw hit, followed by the ``extra`` columns of the
    raw table; strings and nulls pass through unchanged."""
    cols = []
    if site is not None:
        cols.append(F.lit(site).alias("site"))
    cols += [
        F.col(fields.event_id).cast("bigint").alias("event_id"),
        F.col(fields.visitor_path).alias("visitor_id"),
        F.col(fields.ts).alias("ts"),
        F.col(fields.event_type).alias("event_type"),
        F.col(fields.nested(fields.page_url)).alias("page_url"),
        F.col(fields.useragent_path).alias("useragent"),
        F.col(fields.nested(fields.referrer)).alias("referrer"),
        cart_flag(raw, fields.cart_path).alias("cart_add_flag"),
    ]
    return raw.select(*cols, *extra)


def read_hits(tables, sites: dict[str, str] | None = None,
              fields: HitFields = DEFAULT_FIELDS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Canonical hits of several sites, unioned by name (no dedup)."""
    sites = sites or SITE_TABLES
    out = None
    for site, table in sites.items():
        flat = flatten_hits(tables.read(table), site, fields, extra)
        out = flat if out is None else out.unionByName(flat)
    return out


def site_cart_flags(tables, sites: dict[str, str] | None = None,
                    fields: HitFields = DEFAULT_FIELDS) -> DataFrame:
    """``site, hit_id, cart_add_flag`` for every row of every site."""
    sites = sites or SITE_TABLES
    out = None
    for site, table in sites.items():
        raw = tables.read(table)
        part = raw.select(F.lit(site).alias("site"),
                          F.col(fields.event_id).alias("hit_id"),
                          cart_flag(raw, fields.cart_path).alias("cart_add_flag"))
        out = part if out is None else out.unionByName(part)
    return out


def profile_field(raw: DataFrame, path: str, site: str, limit: int = 10) -> DataFrame:
    """The ``limit`` smallest distinct values of a field (nulls first) with its type
    name, to decide how the field must be compared."""
    type_name = field_type(raw, path).simpleString()
    return (raw.select(F.col(path).alias("value"))
            .distinct()
            .orderBy(F.col("value").asc_nulls_first())
            .limit(limit)
            .select(F.lit(site).alias("site"), F.col("value").cast("string"), F.lit(type_name).alias("type")))


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def lookback_start(as_of: dt.date, days: int) -> dt.datetime:
    """Midnight UTC ``days`` days before ``as_of``; rejects ``days <= 0``."""
    if not isinstance(days, int) or days <= 0:
        raise ValueError(f"days must be a positive integer, got {days!r}")
    return utc_midnight(as_of - dt.timedelta(days=days))


def lookback(hits: DataFrame, as_of: dt.date, days: int, ts_col: str = "timestamp") -> DataFrame:
    """Hits at or after midnight UTC ``days`` before ``as_of``, no upper bound.

    The bound is a timestamp literal compared with the bare column, so the
    filter reaches the Parquet scan and prunes row groups."""
    start = lookback_start(as_of, days)
    return hits.where(F.col(ts_col) >= F.lit(start))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
