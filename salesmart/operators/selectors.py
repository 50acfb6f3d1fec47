"""Values that the selectors of a report screen offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import AGREE_TYPES, CHANNELS, GROUP_ORDER, SCRB_CHOICES, Selectors
from ..functions.expr import canonical_rank
from ..functions.rules import HqRules
from .context import selector_condition


def selector_values(norm: DataFrame, rules: HqRules, selected: Selectors = Selectors()) -> DataFrame:
    """Values of each selector in display order, given what is selected already.

    Each list respects the selectors before it but not its own, so a choice can be changed: subscription
    types come from all rows, channels from the rows of the chosen subscription type, contract types from
    those of the chosen channel too, HQs and device groups from what all selectors leave.  All lists come
    from one aggregation to distinct combinations.
    """
    after_scrb = Selectors(scrb=selected.scrb)
    after_channel = Selectors(scrb=selected.scrb, channel=selected.channel)
    lists: list[tuple[str, Selectors, Column]] = [
        ("scrb_type", Selectors(), canonical_rank("value", SCRB_CHOICES)),
        ("chnl_l", after_scrb, canonical_rank("value", CHANNELS)),
        ("agree_type", after_channel, canonical_rank("value", AGREE_TYPES)),
        ("hq", selected, rules.rank_expr("value")),
        ("device_group", selected, canonical_rank("value", GROUP_ORDER)),
    ]
    combinations = norm.select(*[name for name, _, _ in lists]).distinct()
    offered = [F.when(selector_condition(chosen, rules) & F.col(name).isNotNull(),
                      F.struct(F.lit(name).alias("selector"), F.col(name).alias("value"))) for name, chosen, _ in lists]
    values = combinations.select(F.inline(F.array_compact(F.array(*offered)))).distinct()
    place = F.coalesce(*[F.when(F.col("selector") == name, rank) for name, _, rank in lists])
    order = Window.partitionBy("selector").orderBy(place, "value")
    return values.select("selector", "value", F.row_number().over(order).cast("int").alias("ord"))
