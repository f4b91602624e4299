"""Silver and gold views computed directly from the archive, without materializing any tables.

A view returns the same rows as the stored table after a full load. An ad hoc report over views
reads only the columns that it needs and shuffles each feed once.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import FEEDS
from tallyhouse.layers.dimensions import CLEANERS, GOLD_DIMENSIONS
from tallyhouse.layers.facts import FACTS
from tallyhouse.layers.summary import summarise
from tallyhouse.sources.archive import Archive, with_arrival

_FACTS = {fact.name: fact for fact in FACTS}


class Views:
    """Expose warehouse tables by layer and name as lazy DataFrames over an archive directory."""

    def __init__(self, spark: SparkSession, archive_dir: str):
        self.archive = Archive(spark, archive_dir)

    def raw(self, name: str) -> DataFrame:
        return self.archive.raw(FEEDS[name])

    def silver(self, name: str) -> DataFrame:
        if name in _FACTS:
            return _FACTS[name].to_silver(with_arrival(self.raw(name)))
        return CLEANERS[name](self.raw(name))

    def gold(self, name: str) -> DataFrame:
        if name == "daily_summary":
            return summarise(self.gold("order_items"))
        if name in _FACTS:
            return _FACTS[name].to_gold(self.silver(name))
        build_dimension, feeds = GOLD_DIMENSIONS[name]
        return build_dimension(*[self.silver(feed.name) for feed in feeds])
