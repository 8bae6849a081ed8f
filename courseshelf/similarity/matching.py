"""Similarity join: match distinct vectors and expand the matches to their entries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, count, explode, lit

from courseshelf.functions.scores import distance_to_score
from courseshelf.operators.ordering import top_n_per_group
from courseshelf.operators.skew import has_hot_key, salted_join
from courseshelf.schemas import NEIGHBOR
from courseshelf.scratch import persist_with_metrics
from courseshelf.similarity.copies import DistinctVectors
from courseshelf.similarity.hashing import Hashing, assign_cells
from courseshelf.similarity.ranking import (
    TOP_K,
    score_desc_window,
    nest_neighbors,
    select_neighbor_fields,
    top_neighbors,
)
from courseshelf.similarity.selection import all_pairs, best_pairs, hashed_pairs
from courseshelf.similarity.tiles import SearchDirection, StoredTiles, Tiling

MAX_DISTANCE = 1.1
# A single task can easily handle this many pairs. If one neighbor key has more, the join is salted.
UNSALTED_PAIRS = 1_000_000


@dataclass(frozen=True)
class Rules:
    """Neighbor criteria: distance strictly below ``max_distance`` and, if ``k`` is set, rank at most ``k``.

    Ties are kept, so each of m duplicates lists the other m - 1. With ``break_ties``, stored lists
    are truncated to ``k`` neighbors instead, which bounds their size regardless of the duplicate count.
    """

    k: int | None = TOP_K
    max_distance: float = MAX_DISTANCE
    break_ties: bool = False

    def __post_init__(self):
        if self.max_distance <= 0 or (self.k is not None and self.k < 1):
            raise ValueError("k and max_distance must be positive")

    @property
    def min_score(self) -> float:
        """The score that a neighbor must exceed."""
        return distance_to_score(self.max_distance)

    @property
    def list_length(self) -> int | None:
        """The maximum length of a stored neighbor list, or None if unbounded."""
        return self.k if self.break_ties else None


@dataclass(frozen=True)
class Matches:
    """Matched ``pairs`` of distinct vectors, each representing ``copies`` owners with ``neighbor_count`` neighbors.

    Many queries need only ``pairs``, which stays small even when there are many duplicates.
    """

    pairs: DataFrame
    owners: DistinctVectors
    neighbors: DistinctVectors
    pair_count: int | None = None

    def materialized(self) -> "Matches":
        """Return these matches with ``pairs`` checkpointed, so that reusing them does not rerun the search."""
        if self.pair_count is not None:
            return self
        pruned_df = self.pairs.drop(
            "block", "first_id", "neighbor_block", "neighbor_first_id"
        )
        pairs, metrics = persist_with_metrics(pruned_df, pair_count=count("*"))
        return replace(self, pairs=pairs, **metrics)

    def _spread_by(self) -> str | None:
        """Return the column to salt the neighbor join by if the materialized pairs have a hot ``neighbor_key``."""
        is_skewed = self.pair_count > UNSALTED_PAIRS and has_hot_key(
            self.pairs, ["neighbor_key"], UNSALTED_PAIRS
        )
        return "key" if is_skewed else None

    def _with_neighbors(
        self, carried: Sequence[str], *shown: Column | str
    ) -> DataFrame:
        """Return one row per owner ``key`` and neighbor entry."""
        matches = self.materialized()
        pairs = matches.pairs.select(
            "key", "copies", "neighbor_key", "neighbor_copies", *carried
        )
        spread_by = matches._spread_by()
        neighbor_id = col("id").alias("neighbor_id")
        expanded_df = self.neighbors.expand(
            pairs, neighbor_id, *shown, side="neighbor_", spread_by=spread_by
        )
        return expanded_df.drop("neighbor_key", "neighbor_copies")

    def rows(
        self,
        own: Sequence[Column | str] = (),
        shown: Sequence[Column | str] = (),
        carried: Sequence[str] = ("score", "rank"),
    ) -> DataFrame:
        """Return one row per entry (``id``) and neighbor (``neighbor_id``).

        ``own`` selects columns from the entry, ``shown`` from the neighbor, and ``carried`` from the pair.
        """
        expanded_df = self.owners.expand(
            self._with_neighbors(carried, *shown), "id", *own
        ).drop("key", "copies")
        return (
            expanded_df.filter("id != neighbor_id")
            if self.owners is self.neighbors
            else expanded_df
        )

    def lists(
        self, fields: Sequence[str] = NEIGHBOR.names, length: int | None = None
    ) -> DataFrame:
        """Return one row per entry with its ranked ``neighbors``, truncated to ``length`` if given.

        Duplicates share one list, which is built once per slice; each entry is then filtered out of its own list.
        """
        if length is None:
            neighbors_df = self._with_neighbors(["score", "rank"], "title", "link")
        else:
            top_members_df = top_n_per_group(
                self.neighbors.members, ["key"], ["id"], length + 1
            )
            top_members_df = top_members_df.selectExpr(
                "key AS neighbor_key", "id AS neighbor_id", "title", "link"
            )
            matches = self.materialized()
            if spread_by := matches._spread_by():
                neighbors_df = salted_join(
                    matches.pairs, top_members_df, ["neighbor_key"], spread_by
                )
            else:
                neighbors_df = matches.pairs.join(
                    top_members_df.hint("merge"), "neighbor_key"
                )

        def collect_neighbors(df: DataFrame, group_columns: list[str]) -> DataFrame:
            if length is not None:
                df = top_n_per_group(
                    df, group_columns, ["rank", "neighbor_id"], length + 1, name="place"
                )
            return nest_neighbors(df, group_columns)

        lists_df = self.owners.share(neighbors_df, collect_neighbors)
        neighbors = col("neighbors")
        if self.owners is self.neighbors:
            neighbors = F.filter(
                neighbors, lambda neighbor: neighbor["neighbor_id"] != col("id")
            )
        lists_df = lists_df.withColumn(
            "neighbors", neighbors if length is None else F.slice(neighbors, 1, length)
        )
        return lists_df.select(
            "id", select_neighbor_fields(col("neighbors"), fields).alias("neighbors")
        )


def build_tiling(vectors: DataFrame, hashing: Hashing | None = None) -> Tiling:
    """Build tiles for searches with ``hashing``. Unless partitioned into cells, they also support exact search."""
    if hashing is None:
        return Tiling(vectors)
    hashed_df = assign_cells(vectors, hashing)
    if "cell" in hashed_df.columns:
        return Tiling(hashed_df)
    return Tiling(vectors, signatures=array_distinct(hashing.signatures()))


def match_within(
    distinct: DistinctVectors,
    rules: Rules = Rules(),
    hashing: Hashing | None = None,
    tiling: Tiling | None = None,
) -> Matches:
    """Find each entry's neighbors with a similarity self-join. The search is exact unless ``hashing`` is given.

    A ``tiling`` from ``build_tiling`` can be reused across searches.
    """
    candidates_df = find_candidate_pairs(
        distinct, tiling or build_tiling(distinct.vectors, hashing), rules, hashing
    )
    return Matches(keep_top_k_pairs(candidates_df, rules.k), distinct, distinct)


def find_candidate_pairs(
    distinct: DistinctVectors,
    tiling: Tiling,
    rules: Rules,
    hashing: Hashing | None = None,
) -> DataFrame:
    """Return the candidate pairs that ``match_within`` ranks, keeping the partitioning of the search."""
    candidates_df = _counted(_search_within(tiling, rules, hashing))
    return candidates_df.unionByName(
        _duplicate_self_pairs(distinct.vectors, candidates_df)
    )


def find_entry_pairs(
    distinct: DistinctVectors,
    columns: Sequence[str],
    max_distance: float,
    hashing: Hashing | None = None,
) -> DataFrame:
    """Return all entry pairs closer than ``max_distance``.

    Each row has ``id`` and ``columns``, their ``neighbor_``-prefixed counterparts, and ``score``.
    Pairs far outnumber entries, so the entries are nested in their vectors to avoid shuffling the pairs.
    """
    rules = Rules(None, max_distance)
    names = ["id", *columns]
    vectors = distinct.vectors.select("key", "copies")
    bundle_pairs_df = _search_within(
        build_tiling(distinct.bundles(*names), hashing), rules, hashing
    )
    exploded_df = bundle_pairs_df.filter(
        "vector_key != neighbor_vector_key"
    ).withColumn("own", explode("members"))
    entry_pairs_df = exploded_df.withColumn(
        "other", explode("neighbor_members")
    ).select(
        "own.*",
        *(col("other")[name].alias(f"neighbor_{name}") for name in names),
        "score",
    )
    duplicate_matches = Matches(
        _duplicate_self_pairs(vectors, vectors), distinct, distinct
    )
    neighbor_columns = [col(name).alias(f"neighbor_{name}") for name in columns]
    return entry_pairs_df.filter("id != neighbor_id").unionByName(
        duplicate_matches.rows(columns, neighbor_columns, ["score"])
    )


def match_between(
    owners: DistinctVectors, neighbors: DistinctVectors, rules: Rules = Rules()
) -> Matches:
    """Find each owner's neighbors in a separate set of entries."""
    candidates_df = _counted(
        _search_across(Tiling(owners.vectors, neighbors.vectors), rules, mutual=False)
    )
    return Matches(keep_top_k_pairs(candidates_df, rules.k), owners, neighbors)


def match_stored(
    batch: DistinctVectors,
    stored: DistinctVectors,
    tiles: StoredTiles,
    rules: Rules = Rules(),
) -> Matches:
    """Like ``match_between``, but for repeated small batches, each scored against the ``tiles`` of ``stored``."""
    candidates_df = _counted(
        tiles.scored_pairs(batch.vectors, _make_selector(rules, mutual=False), rules.k)
    )
    matches = Matches(
        keep_top_k_pairs(candidates_df, rules.k), batch, stored
    ).materialized()
    return replace(matches, neighbors=stored.only(matches.pairs.select("neighbor_key")))


def match_flagged(
    distinct: DistinctVectors, flag: str, rules: Rules = Rules(), mutual: bool = False
) -> Matches:
    """Find neighbors, among all entries, for the entries whose ``flag`` (one of the ``apart`` columns) is true.

    Unflagged entries are never compared with each other. If ``mutual``, their flagged neighbors are also returned.
    """
    flagged_df = distinct.vectors.filter(col(flag))
    unflagged_df = distinct.vectors.filter(~col(flag))
    tiling = Tiling(flagged_df, unflagged_df, list(SearchDirection))
    pairs = _counted(
        _search_within(tiling, rules).unionByName(_search_across(tiling, rules, mutual))
    )
    return Matches(
        keep_top_k_pairs(
            pairs.unionByName(_duplicate_self_pairs(flagged_df, pairs)), rules.k
        ),
        distinct,
        distinct,
    )


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs found in multiple cells, keeping the highest score."""
    partitioned_df = pairs.repartition("key")
    return partitioned_df.groupBy(
        *(name for name in pairs.columns if name != "score")
    ).agg(F.max("score").alias("score"))


def keep_top_k_pairs(pairs: DataFrame, k: int | None) -> DataFrame:
    """Keep pairs with ``rank`` at most ``k``, counting every duplicate of a higher-scoring neighbor toward the rank."""
    if k is None:
        return pairs
    preceding_count = F.sum("neighbor_count").over(
        score_desc_window("key").rangeBetween(Window.unboundedPreceding, -1)
    )
    ranked_df = top_neighbors(pairs, k, by="key").withColumn(
        "rank", coalesce(preceding_count, lit(0)) + 1
    )
    return ranked_df.filter(col("rank") <= k).withColumn(
        "rank", col("rank").cast("int")
    )


def _search_across(tiling: Tiling, rules: Rules, mutual: bool) -> DataFrame:
    selector = _make_selector(rules, mutual)
    if rules.k is None:
        return tiling.scored_pairs(selector, SearchDirection.ACROSS)
    pairs = tiling.nearest_pairs(selector, rules.k, meeting=SearchDirection.ACROSS)
    return (
        pairs.unionByName(
            tiling.nearest_pairs(selector, rules.k, meeting=SearchDirection.BACK)
        )
        if mutual
        else pairs
    )


def _search_within(
    tiling: Tiling, rules: Rules, hashing: Hashing | None = None
) -> DataFrame:
    selector = (
        partial(hashed_pairs, min_score=rules.min_score, k=rules.k)
        if hashing
        else _make_selector(rules, mutual=True)
    )
    pairs = (
        tiling.scored_pairs(selector)
        if rules.k is None
        else tiling.nearest_pairs(selector, rules.k)
    )
    return deduplicate_pairs(pairs) if tiling.has_cells else pairs


def _make_selector(rules: Rules, mutual: bool) -> Callable:
    selector = all_pairs if rules.k is None else partial(best_pairs, k=rules.k)
    return partial(selector, min_score=rules.min_score, mutual=mutual)


def _counted(found: DataFrame) -> DataFrame:
    return found.withColumn("neighbor_count", col("neighbor_copies"))


def _duplicate_self_pairs(vectors: DataFrame, template_df: DataFrame) -> DataFrame:
    """Pair each duplicated vector with itself, since its entries are exact matches of each other."""
    common_columns = [name for name in vectors.columns if name in template_df.columns]
    return vectors.filter("copies > 1").select(
        *common_columns,
        *(col(name).alias(f"neighbor_{name}") for name in common_columns),
        lit(1.0).alias("score"),
        (col("copies") - 1).alias("neighbor_count"),
    )
