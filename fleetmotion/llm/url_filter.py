"""Allowing and blocking URLs by host and path rules, with built-in functions only.

With its labels reversed, ``example.org`` becomes the key ``org.example.``, a prefix of the keys of
exactly itself and its subdomains. One sorted sweep finds the rule hosts that cover each address,
and a second one the longest path rule under each of those hosts.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmotion.llm.columns import PassthroughColumns
from fleetmotion.llm.prefix_sweep import SEPARATOR, with_prefix_stack
from fleetmotion.llm.staging import stage, aggregate_for_skew_join

RULE_COLUMNS = ["verdict", "host", "path"]

_ADDRESS = "://([^/?#]*+)([^?#]*+)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def normalise_host(host: Column) -> Column:
    """A host without user information, port and closing dot, none of which changes the site."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::\d*+)?\z", "")


def host_key(host: Column) -> Column:
    """The labels of a host from last to first, each followed by a dot, as bytes."""
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    ).cast("binary")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    keep: Collection[str] | None = None,
    ranges: int | None = None,
    normalise: bool = False,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its deciding ``rule`` and the ``verdict``.

    A rule of ``RULE_COLUMNS`` fits its host and all subdomains, where the path starts with its own.
    The longest rule, written as host and path, wins, and of equally long ones that with the longer
    host. Of copies of a rule that disagree, ``block`` wins. A null rule path fits every path, and a
    rule without host or verdict is ignored. If none fits, ``rule`` is null and the verdict is
    ``default``. A URL that is null or lacks ``://`` has an empty host and path. Each distinct
    address is judged once, and a hot host spreads over the sweep's ``ranges`` by its paths.
    ``keep`` names the input columns to return; by default all.

    Hosts and paths count as they are written. For raw URLs, ``normalise`` takes the ``bare_host``
    and reads an empty path as ``/``, so that a port or a closing dot cannot evade a rule.
    """
    carried = PassthroughColumns(pages, ["host", "path", "rule", "verdict"], keep)
    host = url_host(F.col("url"))
    path = url_path(F.col("url"))
    if normalise:
        host, path = normalise_host(host), F.when(
            (path == "") & (host != ""), "/"
        ).otherwise(path)
    parsed = carried.beside(host=host, path=path)
    addresses = stage(parsed.select("host", "path").distinct())
    canonical = stage(_canonicalise_rules(rules))

    rule_hosts = canonical.selectExpr(
        "host_key AS prefix", "host_key AS entry"
    ).distinct()
    by_host = addresses.withColumn(
        "key", _concat_key(host_key(F.col("host")), F.col("path"))
    )
    covered = stage(
        with_prefix_stack(by_host, rule_hosts, ranges).select(
            "host", "path", F.explode("stack").alias("host_key")
        )
    )

    under_host = _concat_key(F.col("host_key"), F.col("path"))
    rule_paths = canonical.select(under_host.alias("prefix"), "entry")
    by_path = covered.withColumn("key", _concat_key(under_host, F.col("host")))
    fitting = with_prefix_stack(by_path, rule_paths, ranges).where(F.size("stack") > 0)
    longest = F.max(F.element_at("stack", -1)).alias("entry")
    winners = aggregate_for_skew_join(fitting, ["host", "path"], longest)
    judged = parsed.join(winners, ["host", "path"], "left").withColumns(
        {
            "rule": F.col("entry.rule"),
            "verdict": F.coalesce("entry.verdict", F.lit(default)),
        }
    )
    return carried.restore(judged)


def _canonicalise_rules(rules: DataFrame) -> DataFrame:
    """One row per ``host_key`` and ``path``, with an ``entry`` that sorts by precedence."""
    written = F.concat("host", "path")
    entry = F.struct(
        F.length(written).alias("length"),
        F.length("host").alias("host_length"),
        written.alias("rule"),
        "verdict",
    )
    return (
        rules.select("verdict", "host", F.coalesce("path", F.lit("")).alias("path"))
        .dropna()
        .groupBy(_lower_ascii(F.col("host")).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(host_key(F.col("host")).alias("host_key"), "path", entry.alias("entry"))
    )


def _concat_key(key: Column, text: Column) -> Column:
    return F.concat(key, F.lit(SEPARATOR), text.cast("binary"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
