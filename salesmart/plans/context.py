"""Loaded reporting state per table location.

Reports read the normalised mart many times per request; it is loaded once
per Spark session and table location and kept persisted (memory, spilling to
disk), like the in-memory cache of a reporting service.  Lost executors
recompute their blocks from the lineage (one scan and one aggregation).
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..functions.rules import DeviceRules, HqRules
from ..operators.context import release_frame, release_shared
from ..operators.normalise import mart_normalise
from ..sources.tables import Sources, stored_state

_NORMALISED: dict[tuple, DataFrame] = {}
_RULES: dict[tuple, object] = {}


def _key(spark: SparkSession, *paths: str) -> tuple:
    return (id(spark), spark.sparkContext.applicationId, *paths)


def _rule_state(spark: SparkSession, src: Sources, name: str) -> str:
    return f"{src.path(name)}@{stored_state(spark, src.path(name))}"


def _rules(spark: SparkSession, src: Sources, name: str, kind: type[HqRules] | type[DeviceRules]):
    """Rules of a table, read again once its files have changed."""
    key = _key(spark, _rule_state(spark, src, name))
    if key not in _RULES:
        _RULES[key] = kind.from_df(src.read(spark, name))
    return _RULES[key]


def hq_rules(spark: SparkSession, src: Sources) -> HqRules:
    return _rules(spark, src, "hq_rules", HqRules)


def device_rules(spark: SparkSession, src: Sources) -> DeviceRules:
    return _rules(spark, src, "device_rules", DeviceRules)


def normalised_mart(spark: SparkSession, src: Sources) -> DataFrame:
    """The normalised mart of ``src``, loaded once and kept persisted.

    The cache is keyed by the snapshot version of a maintained mart, else by the size and
    time of the stored files, and by the same of the HQ rules, so the next report picks up any change
    of either.
    """
    key = _key(spark, src.mart_version(spark), _rule_state(spark, src, "hq_rules"))
    if key not in _NORMALISED:
        # an older snapshot of the same table is superseded: release it
        table = src.mart_table or src.path("device_mart")
        for old in [k for k in _NORMALISED if k[:2] == key[:2] and k[2].split("@")[0] == table and k != key]:
            release_frame(_NORMALISED.pop(old))
        norm = mart_normalise(src.mart(spark), hq_rules(spark, src))
        _NORMALISED[key] = norm.persist(StorageLevel.MEMORY_AND_DISK)
    return _NORMALISED[key]


def release(spark: SparkSession | None = None) -> None:
    """Drop cached state (of one session, or all): reporting marts, rules, report intermediates."""
    release_shared(spark)
    for cache in (_NORMALISED, _RULES):
        for k in list(cache):
            if spark is None or k[0] == id(spark):
                v = cache.pop(k)
                if isinstance(v, DataFrame):
                    release_frame(v)
