"""Typed access to the key/value parameter array of the nested export.

``event_params`` is ``array<struct<key, value: struct<string_value, int_value,
float_value, double_value>>>``. A key may repeat within one event; the first
entry with the key is the one that counts. All helpers are JVM-side
higher-order functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAMS = "event_params"
SLOTS = ("string_value", "int_value", "float_value", "double_value")
NUMERIC_SLOTS = ("int_value", "float_value", "double_value")


def _params(params: Column | str) -> Column:
    return F.col(params) if isinstance(params, str) else params


def param_entry(key: str, params: Column | str = PARAMS) -> Column:
    """The first entry with ``key``, or NULL when the key is absent."""
    return F.get(F.filter(_params(params), lambda p: p["key"] == F.lit(key)), 0)


def param_value(key: str, slot: str, params: Column | str = PARAMS) -> Column:
    """One typed slot of the first entry with ``key``; NULL if the key is absent."""
    if slot not in SLOTS:
        raise ValueError(f"unknown parameter slot {slot!r}; expected one of {SLOTS}")
    return param_entry(key, params)["value"][slot]


def has_param(key: str, params: Column | str = PARAMS) -> Column:
    """True when some entry carries ``key`` (its value may be NULL)."""
    return F.coalesce(F.exists(_params(params), lambda p: p["key"] == F.lit(key)), F.lit(False))


def numeric_param(key: str = "value", fallback: Column | None = None, params: Column | str = PARAMS) -> Column:
    """First non-NULL numeric slot (int, float, double) of the first ``key`` entry, as a double.

    Values of one parameter land in differing slots, so reading a single slot
    loses data. ``fallback`` (for example ``event_value_in_usd``) is used when
    every slot is NULL or the key is absent.
    """
    value = param_entry(key, params)["value"]
    parts = [value[s].cast("double") for s in NUMERIC_SLOTS]
    if fallback is not None:
        parts.append(fallback.cast("double"))
    return F.coalesce(*parts)


def numeric_param_source(key: str = "value", fallback: Column | None = None, params: Column | str = PARAMS) -> Column:
    """Name of the slot ``numeric_param`` read: int, float, double or usd; NULL when none."""
    value = param_entry(key, params)["value"]
    out = F.when(value["int_value"].isNotNull(), F.lit("int"))
    out = out.when(value["float_value"].isNotNull(), F.lit("float"))
    out = out.when(value["double_value"].isNotNull(), F.lit("double"))
    if fallback is not None:
        out = out.when(fallback.isNotNull(), F.lit("usd"))
    return out


def param_keys(params: Column | str = PARAMS) -> Column:
    """Distinct keys of one event, in first-seen order."""
    return F.array_distinct(F.transform(_params(params), lambda p: p["key"]))


def first_entries(params: Column | str = PARAMS) -> Column:
    """One ``struct<key, value>`` per distinct key: the first entry with that key."""
    ps = _params(params)
    return F.transform(
        param_keys(ps),
        lambda k: F.struct(
            k.alias("key"),
            F.get(F.filter(ps, lambda p: p["key"] == k), 0)["value"].alias("value"),
        ),
    )
