"""Jaccard distances, Voronoi partitioning and the recursive self-join of one region within a task.

The algorithm is Quickjoin (Jacox and Samet, 2008) with multiple pivots. Every member of a region
has a list of exclusion marks. Two members that share a mark are not compared, because another
region handles that pair. Each link is therefore found exactly once, regardless of replication.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations_with_replacement, count
from typing import NamedTuple

import numpy as np

from fleetmotion.llm.ragged import Ragged, run_start_mask

NUM_PIVOTS = 8
# A region is split only if its cells together contain at most this fraction of its pairs.
SPLIT_GAIN = 0.75

_MAX_LEAF_SIZE = 32
_BLOCK_SIZE = 512
_MAX_MATRIX_CELLS = 1 << 21


class RegionMembers(NamedTuple):
    """Shingle sets and exclusion marks for a subset of a region's members."""

    sets: Ragged
    marks: Ragged


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the pairwise intersection sizes between the rows of ``left`` and ``right``."""
    shared_values = np.intersect1d(
        _distinct(left.values), _distinct(right.values), assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, _MAX_MATRIX_CELLS // max(counts.shape))
    chunks = zip(
        _iter_incidence_matrices(left, shared_values, chunk_size),
        _iter_incidence_matrices(right, shared_values, chunk_size),
        strict=True,
    )
    for left_matrix, right_matrix in chunks:
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def _iter_incidence_matrices(
    sets: Ragged, shared_values: np.ndarray, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of ``sets`` over the sorted ``shared_values`` in column chunks."""
    if not len(shared_values):
        return
    columns = np.searchsorted(shared_values, sets.values).clip(
        max=len(shared_values) - 1
    )
    is_shared = shared_values[columns] == sets.values
    rows = sets.owners[is_shared]
    columns = columns[is_shared]
    for start in range(0, len(shared_values), chunk_size):
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        matrix = np.zeros(
            (len(sets), min(chunk_size, len(shared_values) - start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        yield matrix


def jaccard_distances(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the pairwise Jaccard distances between non-empty sets."""
    intersection = intersection_sizes(left, right)
    return 1 - intersection / (left.sizes[:, None] + right.sizes - intersection)


def are_similar(left: Ragged, right: Ragged, threshold: Fraction) -> np.ndarray:
    """Test each pair of non-empty sets for similarity >= ``threshold``, using exact arithmetic."""
    intersection = intersection_sizes(left, right)
    union = left.sizes[:, None] + right.sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def assign_voronoi_cells(
    sets: Ragged, candidates: Ragged, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home cell and a boolean matrix of all the cells it is assigned to.

    The home cell is that of the nearest pivot. If a set has a match within radius ``r`` whose home
    is another cell, the triangle inequality puts that pivot at most ``2 r`` further than its own.
    Sets in this window are replicated, but only to lower-numbered cells, so a pair is compared once.
    Candidates within ``2 r`` of an earlier pivot are skipped because they would separate nothing.
    """
    window = 2 * float(1 - threshold) + 1e-9
    is_separated = jaccard_distances(candidates, candidates) > window
    pivots = [0]
    for candidate in range(1, len(candidates)):
        if is_separated[candidate, pivots].all():
            pivots.append(candidate)
    distances = jaccard_distances(sets, candidates.take(np.array(pivots)))
    home = distances.argmin(axis=1)
    in_window = distances - distances.min(axis=1, keepdims=True) <= window
    return home, in_window & (np.arange(len(pivots)) <= home[:, None])


def find_core(
    members: RegionMembers,
    sample: RegionMembers,
    threshold: Fraction,
    count_links: bool,
) -> tuple[np.ndarray, bool]:
    """Return a mask of the core members and whether they are known to be linked.

    Core members need not be compared with each other. If most of the region's ``sample`` shares a
    mark, the core is the members with that mark. Otherwise the sample's largest connected component
    locates the dense part of the region. With ``count_links``, the core is the unmarked members
    within half the radius of that component's consensus set, any two of which link by the triangle
    inequality. Without it, connectivity is enough, so the core is all members linked to the
    component.
    """
    if len(majority_marks := _find_majority_values(sample.marks)):
        return (
            members.marks.where(members.marks.values == majority_marks[0]).sizes > 0,
            False,
        )
    roots = np.arange(len(sample.sets))
    union_components(roots, *are_similar(sample.sets, sample.sets, threshold).nonzero())
    largest_component = sample.sets.take(
        np.flatnonzero(roots == np.bincount(roots).argmax())
    )
    if not count_links:
        return are_similar(members.sets, largest_component, threshold).any(axis=1), True
    shingles = _find_majority_values(largest_component)
    consensus = Ragged(shingles, np.array([0, len(shingles)]))
    is_close = are_similar(members.sets, consensus, (1 + threshold) / 2)[:, 0]
    return is_close & (members.marks.sizes == 0), True


def _find_majority_values(rows: Ragged) -> np.ndarray:
    """Return the values that occur in more than half of the rows, most frequent first."""
    values, counts = np.unique(rows.values, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return values[order[2 * counts[order] > len(rows)]]


def find_region_links(
    sets: Ragged, marks: Ragged, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each link between members with no shared mark once, as pairs of row index arrays."""
    replica_marks = count(np.iinfo(np.int64).min)
    stack = [(np.arange(len(sets)), marks)]
    while stack:
        members, marks = stack.pop()
        member_sets = sets.take(members)
        if len(members) > _MAX_LEAF_SIZE:
            candidates = member_sets.take(
                np.linspace(0, len(members) - 1, NUM_PIVOTS).astype(int)
            )
            home, cell_mask = assign_voronoi_cells(member_sets, candidates, threshold)
            if (cell_mask.sum(axis=0) ** 2).sum() <= SPLIT_GAIN * len(members) ** 2:
                replica_mark = next(replica_marks)
                for cell, cell_rows in enumerate(map(np.flatnonzero, cell_mask.T)):
                    cell_marks = marks.take(cell_rows).appended(
                        replica_mark, home[cell_rows] != cell
                    )
                    stack.append((members[cell_rows], cell_marks))
                continue
        for left, right in _find_leaf_links(member_sets, marks, threshold):
            yield members[left], members[right]


def _find_leaf_links(
    sets: Ragged, marks: Ragged, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    blocks = np.array_split(np.arange(len(sets)), 1 + len(sets) // _BLOCK_SIZE)
    for left, right in combinations_with_replacement(blocks, 2):
        should_compare = (left[:, None] < right) & (
            intersection_sizes(marks.take(left), marks.take(right)) == 0
        )
        if should_compare.any():
            is_linked = are_similar(sets.take(left), sets.take(right), threshold)
            rows, columns = np.nonzero(is_linked & should_compare)
            yield left[rows], right[columns]


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the links ``(left, right)`` into ``roots``, each row's smallest connected row index."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
