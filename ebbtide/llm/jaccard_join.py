"""An exact, size-aware Jaccard similarity self-join of documents on their word shingles.

Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased.
Two documents match if ``100 * intersection >= percent * union``. Identical sets are deduplicated
before the join. The join uses prefix filtering: with shingles in one global order, rarest first,
matching sets must overlap within a short prefix of each:

- **Small sets** enumerate all two-shingle subsets of their prefix. Two small sets can match only
  if they have such a subset in common.
- **Large sets** have too many subsets, so they probe the posting list of each prefix shingle.
  These lists contain every set, large or small, that they can match.

The boundary between the two is the size that minimizes the total estimated cost, as in
Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018).

Posting lists are never expanded into pairs. A list's most central set is its *leader*, and all
lists with the same leader form a *cell*, so matching sets always share a cell. Cells are compared
in tiles of bounded size. Shingles are compared by 64-bit hashes; nothing else is approximate.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.components import connected_components, map_to_roots
from ebbtide.llm.corpus import wrap_in_struct
from ebbtide.llm.ragged import from_lists, concat_ranges, offsets_to_row_indices
from ebbtide.llm.shingles import build_shingle_sets
from ebbtide.operators.frames import broadcast_if_small, union_by_name
from ebbtide.session import checkpoint

# Cap on posting list length, for the cost estimate only. Longer lists are mostly resolved through
# their leader, so extra length adds no cost per member. Near-duplicates would share subsets too.
_LONG_POSTING_LIST_SIZE = 4


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. ``boundary`` and ``tile_shingles`` affect only performance.

    Sets of at most ``boundary`` shingles are small; by default it is chosen by estimated cost.
    ``tile_shingles`` is the approximate maximum number of shingles per task for each join side.
    """

    width: int = 5
    percent: int = 75
    boundary: int | None = None
    tile_shingles: int = 200_000

    def __post_init__(self):
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 50 and at most 100"
            )


def find_similarity_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in a connected component of matching documents. Each set is
    first compared with the leaders of its cells. Sets that end up in a cell's largest component
    need no pairwise comparison, so a large cluster of near-duplicates takes linear work. All other
    sets are compared with their whole cell.

    A text of fewer than ``width`` words is one shingle. A null text or one without words has no
    shingles and no matches. A row with a null id has no matches and a null component. Rows with
    duplicate ids are all returned and share a component. Other columns are ignored, and empty
    input yields an empty result.
    """
    members, sets = _deduplicate_sets(docs, settings)
    cells = _assign_cells(sets, settings)
    roots = connected_components(_match_cell_leaders(cells, sets, settings.percent))

    cells_with_roots = checkpoint(
        map_to_roots(cells.withColumn("root", F.col("set_id")), "root", roots)
    )
    largest_components = checkpoint(
        cells_with_roots.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(F.max(F.struct("count", "root"))["root"].alias("root"))
    )
    remaining_sets = checkpoint(
        cells_with_roots.join(largest_components, ["leader", "root"], "left_anti")
    )
    if not remaining_sets.isEmpty():
        cross_component_edges = _compare_in_tiles(
            remaining_sets, cells_with_roots, sets, settings, spanning=True
        )
        roots = connected_components(roots.union(cross_component_edges))

    documents = members.select(
        "doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("component_id")
    )
    return map_to_roots(documents, "component_id", roots)


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets and the document-to-set mapping.

    The first result has ``left_id < right_id``, where each set is identified by its smallest
    document id. The second has ``doc_id``, ``n_shingles`` and ``set_id`` per row of ``docs``. A
    cluster of near-duplicates produces quadratically many pairs; ``find_similarity_components``
    avoids enumerating them and documents how edge cases are handled.
    """
    members, sets = _deduplicate_sets(docs, settings)
    cells = _assign_cells(sets, settings).withColumn("root", F.col("set_id"))
    pairs = _compare_in_tiles(cells, cells, sets, settings, spanning=False).distinct()
    return pairs, members.withColumn("set_id", F.coalesce("set_id", "doc_id"))


def add_link_counts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other matching rows, to ``find_similar_pairs`` members."""
    doc_counts = checkpoint(members.filter("n_shingles > 0").groupBy("set_id").count())
    symmetric_pairs = pairs.selectExpr(
        "stack(2, left_id, right_id, right_id, left_id) AS (own, set_id)"
    )
    neighbor_counts = symmetric_pairs.join(doc_counts, "set_id").selectExpr(
        "own AS set_id", "count"
    )
    link_counts = checkpoint(
        union_by_name(
            [neighbor_counts, doc_counts.withColumn("count", F.col("count") - 1)]
        )
        .groupBy("set_id")
        .agg(F.sum("count").alias("n_links"))
    )
    members_with_counts = members.join(link_counts, "set_id", "left").fillna(
        0, ["n_links"]
    )
    return members_with_counts.select(*members.columns, "n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in their component, preserving all columns."""
    components = find_similarity_components(docs, settings)
    duplicate_ids = checkpoint(
        components.filter("doc_id != component_id").select("doc_id")
    )
    join_condition = F.col("doc.doc_id") == F.col("doc_id")
    return (
        wrap_in_struct(docs)
        .join(broadcast_if_small(duplicate_ids), join_condition, "left_anti")
        .select("doc.*")
    )


def choose_size_boundary(sets: DataFrame, percent: int) -> int:
    """Return the size cutoff where subset enumeration saves most over list scans, or 0 if none."""
    prefix_length = _prefix_length(percent)
    subset_cost = prefix_length.cast("long") * (prefix_length + 1) / 2
    scan_cost = F.aggregate(
        F.slice("frequencies", 1, prefix_length),
        F.lit(0.0),
        lambda acc, frequency: acc + F.least(frequency, F.lit(_LONG_POSTING_LIST_SIZE)),
    )
    # The unpartitioned window has only one row per distinct size, about sqrt(total shingles).
    best = (
        sets.groupBy("size")
        .agg(F.sum(scan_cost - subset_cost).alias("saving"))
        .withColumn("saving", F.sum("saving").over(Window.orderBy("size")))
        .filter("saving > 0")
        .orderBy(F.desc("saving"), "size")
        .first()
    )
    return best["size"] if best else 0


def _prefix_length(percent: int) -> Column:
    """Return the length of the prefix of shared shingles that any matching set must overlap."""
    return F.expr(f"CAST(size(shingles) - (size * {percent} + 99) DIV 100 + 1 AS int)")


def _deduplicate_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their ``set_id`` (null if unmatchable) and the sets to join."""
    doc_sets = checkpoint(build_shingle_sets(docs, settings.width, settings.percent))
    set_columns = ("size", "shingles", "frequencies", "centrality")
    is_candidate = F.col("fingerprint").isNotNull()
    # Shingles shared only among a set's duplicates sort first and occur in no other set.
    shared_frequencies = F.filter(
        "frequencies", lambda frequency: frequency > F.col("copies")
    )
    n_shared = F.size("frequencies")
    sets = checkpoint(
        doc_sets.filter(is_candidate)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("copies"),
            *[F.max_by(name, F.size("shingles")).alias(name) for name in set_columns],
        )
        .withColumn("frequencies", shared_frequencies)
        .withColumn(
            "shingles", F.slice("shingles", F.size("shingles") - n_shared + 1, n_shared)
        )
    )
    documents = doc_sets.select(
        "doc_id", F.col("size").alias("n_shingles"), "fingerprint"
    )
    candidate_docs = documents.join(sets.select("fingerprint", "set_id"), "fingerprint")
    members = union_by_name([documents.filter(~is_candidate), candidate_docs]).drop(
        "fingerprint"
    )
    return members, sets.filter(_prefix_length(settings.percent) > 0).drop(
        "fingerprint"
    )


def _generate_signatures(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per set and posting list it is in; ``seeks`` marks sets that probe it."""
    boundary = settings.boundary
    if boundary is None:
        boundary = choose_size_boundary(sets, settings.percent)
    prefix_length = _prefix_length(settings.percent)
    is_small = F.col("size") <= boundary
    sets = sets.withColumn("weight", F.size("shingles"))
    set_columns = ("set_id", "centrality", "weight")

    subset_signatures = (
        sets.filter(is_small)
        .select(*set_columns, F.slice("shingles", 1, prefix_length + 1).alias("prefix"))
        .select("*", F.posexplode("prefix").alias("place", "second"))
        .select(
            *set_columns,
            "second",
            F.explode(F.slice("prefix", 1, F.col("place"))).alias("first"),
        )
        .select(
            *set_columns,
            F.lit(True).alias("seeks"),
            F.xxhash64("first", "second").alias("list"),
        )
    )
    shingle_signatures = sets.filter(
        100 * F.col("size") > settings.percent * boundary
    ).select(
        *set_columns,
        (~is_small).alias("seeks"),
        F.explode(F.slice("shingles", 1, prefix_length)).alias("list"),
    )
    return union_by_name([subset_signatures, shingle_signatures])


def _assign_cells(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``leader``, ``set_id`` and ``weight`` (in shingles) for each member of each cell."""
    postings = _generate_signatures(sets, settings)
    # Checkpoint so that the join below shuffles both sides and a skewed posting list can be split.
    leaders = checkpoint(
        postings.groupBy("list")
        .agg(
            F.max(F.struct("centrality", "set_id"))["set_id"].alias("leader"),
            (F.max("seeks") & (F.count("*") > 1)).alias("has_candidates"),
        )
        .filter("has_candidates")
        .select("list", "leader")
    )
    return checkpoint(
        postings.join(leaders, "list").select("leader", "set_id", "weight").distinct()
    )


def _match_cell_leaders(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    leaders = sets.selectExpr(
        "set_id AS leader", "size AS its_size", "shingles AS its_shingles"
    )
    overlap = F.size(F.array_intersect("shingles", "its_shingles")).cast("long")
    return (
        cells.filter("set_id != leader")
        .join(sets.select("set_id", "size", "shingles"), "set_id")
        .join(leaders, "leader")
        .filter(
            _meets_jaccard_threshold(
                overlap, F.col("size") + F.col("its_size"), percent
            )
        )
        .select("leader", "set_id")
    )


def _meets_jaccard_threshold(overlap, size_sum, percent: int):
    return 100 * overlap >= percent * (size_sum - overlap)


def _compare_in_tiles(
    probes: DataFrame,
    targets: DataFrame,
    sets: DataFrame,
    settings: JoinSettings,
    spanning: bool,
) -> DataFrame:
    """Return root pairs of matching probes and targets per cell, splitting big cells into tiles."""

    def count_chunks(df: DataFrame, axis: str) -> DataFrame:
        n_chunks = F.ceil(F.sum("weight") / settings.tile_shingles)
        return df.groupBy("leader").agg(n_chunks.alias(f"n_{axis}s"))

    def assign_tiles(df: DataFrame, partition_axis: str, replication_axis: str):
        return (
            df.join(grid, "leader")
            .join(sets.select("set_id", "size", "shingles"), "set_id")
            .withColumn(
                partition_axis, F.pmod(F.xxhash64("set_id"), f"n_{partition_axis}s")
            )
            .withColumn(
                replication_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replication_axis}s") - 1)),
            )
            .select(
                *tile_keys,
                F.lit(partition_axis == "row").alias("probes"),
                "root",
                "size",
                "shingles",
            )
        )

    tile_keys = ("leader", "row", "column")
    grid = checkpoint(
        count_chunks(probes, "row").join(count_chunks(targets, "column"), "leader")
    )
    scan = partial(_scan_tile, percent=settings.percent, spanning=spanning)
    return (
        union_by_name(
            [
                assign_tiles(probes, "row", "column"),
                assign_tiles(targets, "column", "row"),
            ]
        )
        .groupBy(*tile_keys)
        .applyInArrow(lambda rows: scan(rows), "left_id long, right_id long")
    )


def _scan_tile(rows: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Find matching pairs in a tile, counting overlaps with an inverted index of the targets.

    If ``spanning``, return only edges that merge two components, giving fewer edges than sets.
    """
    shingles, offsets = from_lists(rows["shingles"])
    shingles = shingles.to_numpy()
    row_indices = offsets_to_row_indices(offsets)
    sizes = rows["size"].to_numpy()
    roots = rows["root"].to_numpy().copy()
    is_probe = rows["probes"].to_numpy()
    n_shared = np.diff(offsets)
    postings = np.flatnonzero(~is_probe[row_indices])
    postings = postings[np.argsort(shingles[postings])]
    target_shingles = shingles[postings]
    row_indices = row_indices[postings]

    edges = [np.zeros((0, 2), np.int64)]
    for probe in np.flatnonzero(is_probe):
        is_candidate = ~is_probe & (
            roots != roots[probe] if spanning else roots > roots[probe]
        )
        is_candidate &= _meets_jaccard_threshold(
            np.minimum(n_shared, n_shared[probe]), sizes + sizes[probe], percent
        )
        if not is_candidate.any():
            continue
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        starts = np.searchsorted(target_shingles, probe_shingles)
        hit_rows = row_indices[
            concat_ranges(
                starts,
                np.searchsorted(target_shingles, probe_shingles, "right") - starts,
            )
        ]
        overlaps = np.bincount(hit_rows, minlength=len(sizes))
        matched_roots = np.unique(
            roots[
                is_candidate
                & _meets_jaccard_threshold(overlaps, sizes + sizes[probe], percent)
            ]
        )
        edges.append(
            np.column_stack((np.full_like(matched_roots, roots[probe]), matched_roots))
        )
        if spanning:
            roots[np.isin(roots, matched_roots)] = roots[probe]
    left_ids, right_ids = np.concatenate(edges).T
    return pa.table({"left_id": left_ids, "right_id": right_ids})
