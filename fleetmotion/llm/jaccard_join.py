"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so the join partitions a metric space:

1. Shingle sets are deduplicated and assigned to initial regions, such that any two linked sets
   share a region (see ``neighbourhoods``).
2. Pivots partition a region into Voronoi cells. Sets in the triangle-inequality window of another
   cell are replicated to it, and each cell becomes a new region. Spark splits regions that are too
   large for a task, and each task continues the recursion locally (see ``metric_space``).
3. A large region that pivots cannot split, such as one cluster of near duplicates, is tiled across
   tasks. Pairs within its core are skipped, as the triangle inequality already links them.
4. Tasks return a spanning forest and link counts instead of the pairs, and the forests are merged
   into connected components.
"""

from collections.abc import Collection
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from fleetmotion.llm import metric_space
from fleetmotion.llm.batches import iter_batch_slices
from fleetmotion.llm.columns import PassthroughColumns
from fleetmotion.llm.components import find_component_roots
from fleetmotion.llm.neighbourhoods import Neighbourhoods
from fleetmotion.llm.ragged import Ragged, sizes_to_offsets
from fleetmotion.llm.shingles import shingle_sets
from fleetmotion.llm.staging import stage, stage_and_clean_up, aggregate_for_skew_join
from fleetmotion.schemas import extend_schema

# Fixed overhead added to a set's shingle count to get its weight. Also caps the members per region.
_MEMBER_WEIGHT = 256

# ``load`` is the total ``weight`` of a region. ``marks`` are explained in ``metric_space``: here
# they are the set's lower labels, the depths at which it was replicated, and its side of a tile.
_MEMBER = ("region", "load", "set_id", "copies", "weight", "marks", "shingles")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Documents link if their sets of ``width``-word shingles are at least ``threshold`` similar.
    ``capacity`` is the approximate maximum number of shingles per task. Without ``prefilter``, the
    whole corpus is a single initial region, which only suits a corpus of a few clusters. Neither
    ``capacity`` nor ``prefilter`` affects the result.
    """

    width: int = 5
    threshold: float = 0.8
    capacity: int = 1 << 21
    prefilter: bool = True

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1 or self.capacity < 4:
            raise ValueError(f"impossible settings: {self}")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_jaccard_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    keep: Collection[str] | None = None,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links`` to documents ``(doc_id, text)``.

    Shingles are computed by ``shingle_sets`` over the whole text. The threshold is inclusive.
    ``component_id`` is the smallest non-null id in the document's connected component, including
    its own, and ``n_links`` is the number of other rows linked to it. A text that is null or has
    no words has no links. Duplicate rows count as separate copies.

    Counting links requires comparing each member outside the core of a large cluster with all other
    members. Disabling ``count_links`` omits ``n_links`` and allows a much larger core.
    ``keep`` lists the input columns to return (default: all).
    """
    passthrough = PassthroughColumns(
        docs, ["n_shingles", "component_id", *["n_links"] * count_links], keep
    )
    texts = docs.select(F.col("text").alias("text"))
    neighbourhoods = Neighbourhoods(texts, config.width, config.ratio)
    profiled = stage(
        passthrough.beside(
            doc_id=F.col("doc_id"),
            text_key=_text_key(),
            profile=neighbourhoods.profile(F.col("text")),
        ).select(*passthrough.names, "doc_id", "text_key", "profile.*")
    )
    representative_cols = ("text_key", "n_shingles", "n_rare", "common_labels")
    sets = stage(
        profiled.where("n_shingles > 0")
        .groupBy("set_hash", "set_check")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_doc"),
            *[F.first(name).alias(name) for name in representative_cols],
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )

    def compute_components() -> DataFrame:
        single_region = sets.selectExpr("set_id", "0L AS label")
        labels = (
            stage(neighbourhoods.labels(sets)) if config.prefilter else single_region
        )
        members = _build_initial_regions(texts, sets, labels, config)
        return _assign_components(
            sets, stage(_find_links(members, config, count_links))
        )

    components = stage_and_clean_up(docs.sparkSession, compute_components)
    result = profiled.join(components, ["set_hash", "set_check"], "left").withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "n_links": F.zeroifnull("n_links"),
        }
    )
    return passthrough.restore(result)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have the smallest id in their component, unchanged.

    Rows are deduplicated on id and text. Texts without words have no links, so they are kept. If a
    component has only null ids, each of its distinct texts is kept.
    """
    passthrough = PassthroughColumns(docs, [])
    keyed = passthrough.beside(
        doc_id=F.col("doc_id"), text=F.col("text"), key=_row_key()
    )
    components = find_jaccard_components(
        keyed, config, count_links=False, keep=["key", "doc_id"]
    )
    representatives = components.where(F.equal_null("doc_id", "component_id"))
    return passthrough.restore(
        keyed.drop("text").dropDuplicates(["key"]).join(representatives, "key", "semi")
    )


def _text_key() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _row_key() -> Column:
    return F.concat(_text_key(), F.concat_ws("", "doc_id").cast("binary"))


def _build_initial_regions(
    texts: DataFrame, sets: DataFrame, labels: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of neighbourhoods with two or more sets, staging only their shingles."""

    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        chunks = [
            shingle_sets(texts[rows], config.width) for rows in iter_batch_slices(texts)
        ]
        return pa.concat_arrays([chunk.to_arrow() for chunk in chunks])

    weight = F.least(F.col("n_shingles") + _MEMBER_WEIGHT, F.lit(config.capacity // 4))
    weighted_labels = labels.join(
        sets.select("set_id", weight.alias("weight")), "set_id"
    )
    size_aggs = [F.sum("weight").alias("load"), F.count("*").alias("n_sets")]
    set_regions = (
        labels.join(
            aggregate_for_skew_join(weighted_labels, ["label"], *size_aggs).where(
                "n_sets > 1"
            ),
            "label",
        )
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("label", "load")).alias("regions"))
        .join(sets, "set_id")
    )
    distinct_texts = texts.withColumn("text_key", _text_key()).dropDuplicates(
        ["text_key"]
    )
    staged_sets = stage(
        distinct_texts.join(set_regions, "text_key")
        .withColumns({"weight": weight, "shingles": compute_shingles("text")})
        .select("set_id", "copies", "regions", "weight", "shingles")
    )
    lower_labels = F.filter(
        "regions.label", lambda other_label: other_label < F.col("label")
    )
    return (
        staged_sets.select("*", F.inline("regions"))
        .withColumns({"region": F.hex("label"), "marks": lower_labels})
        .select(*_MEMBER)
    )


def _find_links(
    members: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Split regions until each fits in a task, then self-join each. Every split prunes pairs."""
    fits_in_task = F.col("load") <= config.capacity
    regions, core_links = [], []
    for depth in count():
        regions.append(members.where(fits_in_task))
        if members.where(~fits_in_task).count() == 0:
            break
        assignments = stage(
            _assign_cells(members.where(~fits_in_task), config, count_links)
        )
        with_split_stats = assignments.join(
            stage(_evaluate_splits(assignments)), "region"
        )
        unsplittable = with_split_stats.where("NOT splits")
        regions.append(_tiles(unsplittable, config.capacity))
        linked_core = unsplittable.where("in_core AND core_is_linked")
        core_links.append(
            linked_core.selectExpr("set_id", "core_root", "core_copies - copies")
        )
        members = _cells(with_split_stats.where("splits"), depth)
    region_links = _join_regions(reduce(DataFrame.union, regions), config.ratio)
    return reduce(DataFrame.union, core_links, region_links)


def _assign_cells(
    members: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Add each member's ``home`` cell, all its assigned ``cells``, and the result of ``find_core``.

    Each region is hash-partitioned, and every partition receives the same few pivot candidates.
    """
    threshold = config.ratio
    new_fields = {"home": LongType(), "cells": ArrayType(LongType())}
    new_fields |= dict.fromkeys(("in_core", "core_is_linked"), BooleanType())

    def assign_partition(partition: pa.Table, sample: pa.Table) -> pa.Table:
        local_members = _as_members(partition)
        candidates = _as_members(sample.sort_by("set_id"))
        home, cell_mask = metric_space.assign_voronoi_cells(
            local_members.sets, candidates.sets, threshold
        )
        cells = Ragged(
            np.nonzero(cell_mask)[1], sizes_to_offsets(cell_mask.sum(axis=1))
        )
        in_core, is_linked = metric_space.find_core(
            local_members, candidates, threshold, count_links
        )
        columns = [home, cells.to_arrow(), in_core, np.full(len(home), is_linked)]
        return pa.table(
            [*partition.select(_MEMBER).columns, *columns], [*_MEMBER, *new_fields]
        )

    member_hash = F.xxhash64("region", "set_id")
    n_partitions = F.ceil(F.col("load") / config.capacity)
    pivots = (
        members.groupBy(
            "region", "load", F.pmod(member_hash, F.lit(metric_space.NUM_PIVOTS))
        )
        .agg(
            F.min_by(F.struct("set_id", "marks", "shingles"), member_hash).alias(
                "pivot"
            )
        )
        .withColumn("of_part", _explode_range(n_partitions))
        .selectExpr("region AS of_region", "of_part", "pivot.*")
    )
    return (
        members.withColumn("part", F.pmod(member_hash, n_partitions))
        .groupBy("region", "part")
        .cogroup(pivots.groupBy("of_region", "of_part"))
        .applyInArrow(assign_partition, extend_schema(members.schema, **new_fields))
    )


def _as_members(rows: pa.Table) -> metric_space.RegionMembers:
    return metric_space.RegionMembers(
        *(Ragged.from_arrow(rows[name]) for name in ("shingles", "marks"))
    )


def _evaluate_splits(assignments: DataFrame) -> DataFrame:
    """Return each region's cell loads, core statistics, and whether a split prunes enough pairs."""
    is_core_home_row = "in_core AND cell = home"
    remaining_pair_fraction = F.sum(F.pow(F.col("cell_load") / F.col("load"), 2))
    return (
        assignments.withColumn("cell", F.explode("cells"))
        .groupBy("region", "load", "cell")
        .agg(
            F.sum("weight").alias("cell_load"),
            F.expr(f"sum(IF({is_core_home_row}, weight, 0)) AS core_load"),
            F.expr(f"sum(IF({is_core_home_row}, copies, 0)) AS core_copies"),
            F.expr(f"min(IF({is_core_home_row}, set_id, NULL)) AS core_root"),
        )
        .groupBy("region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "cell_load"))).alias(
                "cell_loads"
            ),
            (remaining_pair_fraction <= metric_space.SPLIT_GAIN).alias("splits"),
            *[F.sum(name).alias(name) for name in ("core_load", "core_copies")],
            F.min("core_root").alias("core_root"),
        )
    )


def _cells(members: DataFrame, depth: int) -> DataFrame:
    """Turn Voronoi cells into regions. Replicas share a mark, as they are compared elsewhere."""
    cell = F.col("cell")
    column_updates = {
        "region": F.concat_ws("/", "region", cell),
        "load": F.col("cell_loads")[cell],
        "marks": _append_mark(F.when(cell != F.col("home"), depth)),
    }
    return (
        members.withColumn("cell", F.explode("cells"))
        .withColumns(column_updates)
        .select(*_MEMBER)
    )


def _tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Hash-partition a region into blocks and create a region for each pair of blocks to compare.

    Core members go into separate blocks, which are paired only with non-core blocks.
    """
    n_core_blocks = F.ceil(2 * F.col("core_load") / capacity)
    n_outer_blocks = F.ceil(2 * (F.col("load") - F.col("core_load")) / capacity)
    member_hash, in_core, own_block, other_block = F.xxhash64("set_id"), *map(
        F.col, ("in_core", "own", "other")
    )
    block = F.when(
        in_core, n_outer_blocks + F.pmod(member_hash, n_core_blocks)
    ).otherwise(F.pmod(member_hash, n_outer_blocks))
    column_updates = {
        "region": F.concat_ws(
            ":",
            "region",
            F.least(own_block, other_block),
            F.greatest(own_block, other_block),
        ),
        "marks": _append_mark(
            F.when(own_block < other_block, -1).when(own_block > other_block, -2)
        ),
    }
    return (
        members.withColumn("own", block)
        .withColumn(
            "other",
            _explode_range(
                n_outer_blocks + F.when(in_core, 0).otherwise(n_core_blocks)
            ),
        )
        .withColumns(column_updates)
        .select(*_MEMBER)
    )


def _explode_range(limit: Column) -> Column:
    return F.explode(F.when(limit > 0, F.sequence(F.lit(0), limit - 1)))


def _append_mark(mark: Column) -> Column:
    """Append ``mark`` to the ``marks`` column, ignoring nulls."""
    return F.array_compact(F.array_append("marks", mark.cast("long")))


def _join_regions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join each region and return ``(set_id, root, n_links)`` for its linked members."""

    def join_region(region: pa.Table) -> pa.Table:
        set_ids = region["set_id"].to_numpy()
        copies = region["copies"].to_numpy()
        roots = np.arange(len(set_ids))
        n_links = np.zeros(len(set_ids), np.int64)
        for left, right in metric_space.find_region_links(
            *_as_members(region), threshold
        ):
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            metric_space.union_components(roots, left, right)
        return pa.table(
            {"set_id": set_ids, "root": set_ids[roots], "n_links": n_links}
        ).filter(n_links > 0)

    return members.groupBy("region").applyInArrow(
        join_region, "set_id long, root long, n_links long"
    )


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's ``component_id`` and its per-document ``n_links``."""
    roots = find_component_roots(links.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("to_other_sets"))
    sets_with_roots = (
        sets.join(roots, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    component_ids = aggregate_for_skew_join(
        sets_with_roots, ["root"], F.min("first_doc").alias("component_id")
    )
    n_links = (F.zeroifnull("to_other_sets") + F.col("copies") - 1).alias("n_links")
    return sets_with_roots.join(component_ids, "root").select(
        "set_hash", "set_check", "component_id", n_links
    )
