"""The bot registry: finding it, reading its keys, and appending to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.functions.useragent import ua_key

REGISTRY_UA = "_ridgeline.BOT.user_agent"


class RegistryNotFound(LookupError):
    """Raised when the registry cannot be resolved to exactly one table."""


def resolve_registry_name(tables, expected: str = "bot_registry", prefix: str | None = None) -> str:
    """The expected table name if it exists, else the single table whose
    name starts with ``prefix`` (a literal prefix: ``%`` and ``_`` are plain
    characters). Zero or several matches raise, naming the candidates."""
    if tables.exists(expected):
        return expected
    if prefix is None:
        raise RegistryNotFound(f"registry table {expected!r} does not exist and no prefix was given")
    matches = [n for n in tables.names() if n.startswith(prefix)]
    if len(matches) != 1:
        raise RegistryNotFound(
            f"registry {expected!r} not found; {len(matches)} tables start with "
            f"{prefix!r}: {matches}")
    return matches[0]


def read_registry(tables, expected: str = "bot_registry", prefix: str | None = None) -> DataFrame:
    """Every record of the resolved registry table, unchanged."""
    return tables.read(resolve_registry_name(tables, expected, prefix))


def known_bot_keys(registry: DataFrame, ua_path: str = REGISTRY_UA) -> DataFrame:
    """Distinct non-empty UA keys of the registry, whatever the flag or
    category of a record say. Stays a DataFrame: the registry grows."""
    key = ua_key(F.col(ua_path))
    return (registry.select(key.alias("ua_key"))
            .where(F.col("ua_key").isNotNull() & (F.col("ua_key") != ""))
            .distinct())


def registration_times(registry: DataFrame, ua_path: str = REGISTRY_UA) -> DataFrame:
    """Every registry key with ``registered_at``, the earliest upload of a record with it."""
    return (registry.select(ua_key(F.col(ua_path)).alias("ua_key"), "uploaded_at").where(F.col("ua_key") != "")
            .groupBy("ua_key").agg(F.min("uploaded_at").alias("registered_at")))
