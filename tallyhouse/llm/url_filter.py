"""Allowing and blocking URLs by host and path rules, in built-in functions alone.

A URL's keys are the rules that would fit it: an ending of its host followed by a beginning of its
path. One Bloom filter cascade over all keys of the corpus knows which of them are rules, and a
second over the rules knows which of those block. Judging is then a projection, without any join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bloom_cascade import BloomCascade, long_array
from tallyhouse.sources.scratch import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add to each ``url`` its ``host`` and ``path``, the deciding ``rule`` and a ``verdict``.

    ``rules`` has a ``host``, a ``path`` and the ``verdict`` "allow" or "block". A rule fits its
    host and all subdomains where the URL's path starts with its own. The longest rule decides, and
    of equally long ones that with the longer host. Without one, the verdict is ``default``.

    A URL that is null or lacks "://" has an empty host and path. A rule without a path fits all
    paths, one without a host or a known verdict is ignored, and one with both verdicts blocks.
    ``pages`` is read to build the cascade and again to be judged, so it must not change meanwhile.
    """
    rules = materialize(_normalise_rules(rules))
    host, path = F.col("host"), F.col("path")
    located = pages.withColumns(
        {"host": _ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    keys = _keys(host, path, rules)
    listed = BloomCascade.of(rules, located.select(F.explode(keys).alias("key")))
    blocking = BloomCascade.of(rules.filter(F.col("verdict") == "block"), rules)

    def ranked(key: Column) -> Column:
        host_length = F.length(F.substring_index(key, "/", 1))
        return F.struct(
            F.length(key).alias("length"), host_length.alias("host"), key.alias("key")
        )

    longest = F.array_max(
        F.transform(F.filter(keys, lambda key: listed.contains(key)), ranked)
    )
    rule = F.col("rule")
    verdict = F.when(rule.isNull(), default).when(blocking.contains(rule), "block")
    ruled = located.withColumn("rule", longest["key"])
    return ruled.withColumn("verdict", verdict.otherwise("allow"))


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """The rules that can fit a URL, each with its ``key``."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    usable = (
        host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
        & F.col("verdict").isin("allow", "block")
    )
    return rules.filter(usable).select(
        F.concat(host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )


def _keys(host: Column, path: Column, rules: DataFrame) -> Column:
    """A URL's keys, in just those numbers of labels and lengths of path that some rule has."""
    shapes = rules.select("labels", "path_length").distinct().collect()

    def key(labels: Column, length: Column) -> Column:
        ending = F.call_function(
            "substring_index", host, F.lit("."), -labels.cast("int")
        )
        return F.concat(ending, F.left(path, length.cast("int")))

    columns = [long_array(shape[at] for shape in shapes) for at in range(2)]
    return F.array_distinct(F.zip_with(*columns, key))


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())
