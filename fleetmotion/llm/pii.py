"""Replacing personal data by keyed surrogates, with built-in functions only.

The text stays natural: an e-mail address becomes another address, a Greek woman's name another
Greek woman's name. Throughout the corpus, one entity has one surrogate, two entities never share
one, and no generated surrogate is an entity that the corpus really holds. Given names are not
generated but swapped among themselves, so the corpus may hold their surrogates too.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.llm.columns import PassthroughColumns
from fleetmotion.llm.pii_detection import (
    GIVEN_NAMES,
    NameLists,
    mention_pattern,
    extract_name_words,
    parse_mention,
)
from fleetmotion.llm.pii_surrogates import (
    candidate,
    given_name_surrogate,
    canonical_identity,
    apply_original_format,
)
from fleetmotion.llm.staging import stage

_MAX_ATTEMPTS = 64


def replace_pii(
    docs: DataFrame,
    key: bytes,
    keep: Collection[str] | None = None,
    given_names: NameLists = GIVEN_NAMES,
) -> DataFrame:
    """Rewrite each whole ``text``, and add ``n_mentions`` and the sorted ``pii_kinds`` replaced.

    The kinds are those of ``pii_detection``. Of mentions that overlap, the leftmost is replaced.
    A text without any, null or empty too, comes back unchanged and is not shuffled. Repeated rows
    are rewritten alike. The same ``key`` and corpus give the same result. Keep the key secret, and
    with it the query plans and event logs, which hold values derived from it. ``keep`` names the
    input columns to return; by default all. Persons are recognised by ``given_names``, which are
    also each other's surrogates.
    """
    carried = PassthroughColumns(docs, ["text", "n_mentions", "pii_kinds"], keep)
    pattern = mention_pattern(F.col("names"))
    scanned = stage(
        carried.beside(
            text=F.col("text"), names=extract_name_words(F.col("text"), given_names)
        )
        .withColumn("mentions", F.regexp_extract_all("text", pattern, 0))
        .withColumn("n_mentions", F.zeroifnull(F.array_size("mentions")).cast("long"))
        .withColumn("row_id", F.monotonically_increasing_id())
    )
    clean = scanned.where("n_mentions = 0").withColumn("pii_kinds", F.array())
    affected = scanned.where("n_mentions > 0")
    pieces = F.zip_with(
        F.split("text", pattern), "written", lambda a, b: F.concat_ws("", a, b)
    )
    rewritten = affected.join(
        _build_replacements(affected, key, given_names), "row_id"
    ).withColumn("text", F.concat_ws("", pieces))
    return carried.restore(rewritten.drop("written").unionByName(clean))


def pseudonymise(
    docs: DataFrame, key: bytes, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """``docs`` with the ``text`` of ``replace_pii``, and its columns otherwise as they are."""
    neutral = [
        "text" if name == "text" else f"_{at}" for at, name in enumerate(docs.columns)
    ]
    replaced = replace_pii(docs.toDF(*neutral), key, given_names=given_names)
    return replaced.select(*neutral).toDF(*docs.columns)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a ``surrogate`` to each distinct row ``(kind, identity)``.

    Entities propose candidates in turns. One that is a real identity or already given out is
    refused, and of entities that propose the same one the least gets it. The others try again.
    """
    pending = stage(entities.select("kind", "identity").distinct())
    taken = pending.withColumnRenamed("identity", "surrogate")
    granted = []
    for attempt in range(_MAX_ATTEMPTS):
        proposal = candidate(F.col("kind"), F.col("identity"), key, attempt)
        claims = pending.select("kind", proposal.alias("surrogate"), "identity")
        winners = stage(
            claims.unionByName(taken, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
            .agg(
                F.min("identity").alias("identity"),
                F.expr("every(identity IS NOT NULL) AS free"),
            )
            .where("free")
            .drop("free")
        )
        granted.append(winners)
        if winners.count() == pending.count():
            return reduce(DataFrame.union, granted)
        taken = taken.union(winners.select("kind", "surrogate"))
        pending = stage(pending.join(winners, ["kind", "identity"], "anti"))
    raise ValueError(
        "the corpus holds so many entities of one kind that no surrogates are left"
    )


def _build_replacements(
    affected: DataFrame, key: bytes, given_names: NameLists
) -> DataFrame:
    """Per ``row_id``: what is ``written`` for each of its mentions in turn, and their kinds."""
    kind, body = F.col("kind"), F.col("body")
    mentions = stage(
        affected.select("row_id", F.posexplode("mentions").alias("place", "mention"))
        .select(
            "row_id",
            "place",
            F.inline(F.array(parse_mention(F.col("mention"), given_names))),
        )
        .withColumn("identity", canonical_identity(kind, body))
    )
    surrogates = assign_surrogates(mentions.where(kind != "given_name"), key)
    new_body = (
        F.when(kind == "given_name", given_name_surrogate(body, key, given_names))
        .when(kind == "ipv4", F.col("surrogate"))
        .otherwise(apply_original_format(body, F.col("surrogate")))
    )
    written = F.struct("place", F.concat("lead", new_body, "tail").alias("text"))
    return (
        mentions.join(surrogates, ["kind", "identity"], "left")
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(written))["text"].alias("written"),
            F.sort_array(F.collect_set("kind")).alias("pii_kinds"),
        )
    )
