"""Co-occurrence counts for members of sets, such as products in baskets or purchase histories.

Input has one row per set and member. Large sets are split across tasks, and where a minimum count
or top-N limit allows it, the largest sets are never expanded into pairs. Results are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillscope.functions.columns import null_to_false, null_to_zero
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.ranking import top_per_key
from tillscope.sources.scratch import materialize, materialize_with_metrics

TILE_SIZE = 200

# Bitmasks (one bit per held-out set) are joined to every counted pair, so each is capped at 64 bytes.
_SETS_HELD_AS_BITS = 512
_WORD_BITS = 64

# Comparing two masks is much cheaper than counting a pair, so mask tiles are larger.
_MASK_TILE_SIZE = 2000
_SEEDS_PER_PLACE = 8

# Up to this many distinct masks, exhaustive comparison is faster than pruning.
_FEW_MASKS = 1024


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count so AQE cannot coalesce small inputs with high fan-out."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def explode_pairs(df: DataFrame, members: str, *kept: str) -> DataFrame:
    """Pair each element of a short array (``first``) with each later one (``second``), retaining ``kept`` columns."""
    later_members = F.slice(members, col("_position") + 2, F.size(members))
    exploded = df.select(
        *kept, members, posexplode(members).alias("_position", "first")
    )
    return exploded.select(*kept, "first", explode(later_members).alias("second"))


def member_pairs(
    members: DataFrame, sets: Sequence[str], member: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one row per set and pair of its members, with ``first`` less than ``second``.

    Sets with more than ``tile_size`` members are split into tiles, and the tile pairs are distributed across tasks.
    """
    tile_counts = members.groupBy(*sets).agg(
        F.ceil(count("*") / tile_size).alias("_tiles")
    )
    tiled = join_dimension(members, tile_counts.filter(col("_tiles") > 1), sets, "left")

    member_list = sort_array(collect_list(member)).alias("_members")
    small_pairs = explode_pairs(
        tiled.filter(col("_tiles").isNull()).groupBy(*sets).agg(member_list),
        "_members",
        *sets,
    )

    tiles = (
        tiled.filter(col("_tiles").isNotNull())
        .groupBy(*sets, "_tiles", pmod(xxhash64(member), "_tiles").alias("_tile"))
        .agg(collect_list(member).alias("_members"))
    )
    tile = col("_tile")
    join_keys = [*sets, "_row", "_column"]
    col_index = explode(sequence(tile, col("_tiles") - 1))
    row_index = explode(sequence(lit(0), tile))
    left = tiles.select(
        *sets, tile.alias("_row"), col_index.alias("_column"), "_members"
    )
    right = tiles.select(
        *sets,
        row_index.alias("_row"),
        tile.alias("_column"),
        col("_members").alias("_others"),
    )
    large_pairs = (
        spread(left, *join_keys)
        .join(spread(right, *join_keys), join_keys)
        .select(*join_keys, "_others", explode("_members").alias("one"))
        .select(*join_keys, "one", explode("_others").alias("other"))
        .filter("_row < _column OR one < other")
        .select(
            *sets,
            least("one", "other").alias("first"),
            greatest("one", "other").alias("second"),
        )
    )
    return union_by_name([small_pairs, large_pairs])


def count_pairs_within_window(
    df: DataFrame, sequence_col: Column | str, window: int
) -> DataFrame:
    """Count pairs of distinct members at most ``window`` positions apart in the array column ``sequence_col``.

    Returns ``first``, ``second`` and ``count``. The cost is linear in the array length.
    """
    current, neighbour = col("here"), col("there")
    return (
        df.select(array_compact(sequence_col).alias("members"))
        .select("members", posexplode("members").alias("position", "here"))
        .select(
            "here",
            explode(F.slice("members", col("position") + 2, window)).alias("there"),
        )
        .filter(current != neighbour)
        .groupBy(
            least(current, neighbour).alias("first"),
            greatest(current, neighbour).alias("second"),
        )
        .count()
    )


def frequent_members(members: DataFrame, member: str, min_count: int) -> DataFrame:
    """Keep rows whose member appears in at least ``min_count`` sets, adding its set count as ``support``."""
    support = members.groupBy(member).agg(count("*").alias("support"))
    return join_dimension(members, support.filter(col("support") >= min_count), member)


@dataclass(frozen=True)
class _HeldOutSets:
    """Large sets excluded from pair expansion: their ``sizes`` and per-member ``masks`` with one bit per set."""

    sizes: list[int]
    masks: DataFrame

    def in_common(self, left: str, right: str) -> Column:
        """Count the held-out sets shared by two masks, returning 0 if either is null."""
        words = range(ceil(len(self.sizes) / _WORD_BITS))
        return null_to_zero(
            sum(bit_count(col(left)[i].bitwiseAND(col(right)[i])) for i in words)
        ).cast("bigint")

    def bits(self, mask: str) -> Column:
        """Return the positions of the mask's 1 bits, ordered from the smallest held-out set to the largest."""
        positions = sequence(lit(len(self.sizes) - 1), lit(0))
        return F.filter(
            positions,
            lambda bit: getbit(col(mask)[floor(bit / _WORD_BITS)], bit % _WORD_BITS)
            == 1,
        )


def _count_cooccurrences(
    members: DataFrame,
    set_id: str,
    member: str,
    min_count: int,
    max_held_out: int,
    tile_size: int,
) -> tuple[DataFrame, _HeldOutSets | None]:
    """Count shared sets per pair without expanding the ``max_held_out`` largest oversized sets.

    Returns the full counts for pairs that share at least one expanded set, and the held-out sets, if any.
    """
    members = materialize(
        frequent_members(members, member, min_count).select(set_id, member), "members"
    )
    oversized = members.groupBy(set_id).count().filter(col("count") > tile_size)
    largest_sets = dict(oversized.orderBy(desc("count"), set_id).take(max_held_out))
    counts = (
        member_pairs(
            members.filter(~col(set_id).isin(list(largest_sets))),
            [set_id],
            member,
            tile_size,
        )
        .groupBy("first", "second")
        .agg(count("*").alias("shared"))
    )
    held = None
    if largest_sets:
        mask_words = [
            expr(
                f"bit_or(if(bit div {_WORD_BITS} = {word}, shiftleft(1L, bit % {_WORD_BITS}), 0))"
            )
            for word in range(ceil(len(largest_sets) / _WORD_BITS))
        ]
        masks = (
            members.filter(col(set_id).isin(list(largest_sets)))
            .withColumn(
                "bit",
                array_position(lit(list(largest_sets)), col(set_id)).cast("int") - 1,
            )
            .groupBy(col(member).alias("member"))
            .agg(array(*mask_words).alias("mask"))
        )
        held = _HeldOutSets(list(largest_sets.values()), masks)
        for side in ("first", "second"):
            counts = join_dimension(
                counts, masks.toDF(side, f"{side}_mask"), side, "left"
            )
        shared_count = col("shared") + held.in_common("first_mask", "second_mask")
        counts = counts.select("first", "second", shared_count.alias("shared"))
    return counts.filter(col("shared") >= min_count), held


def frequent_pairs(
    members: DataFrame,
    set_id: str,
    member: str,
    min_count: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs (``first``, ``second``) that co-occur in at least ``min_count`` sets, with the count as ``shared``.

    Any such pair must share a set outside the ``min_count - 1`` largest, so those are not expanded.
    """
    max_held_out = min(max(min_count - 1, 0), _SETS_HELD_AS_BITS)
    return _count_cooccurrences(
        members, set_id, member, min_count, max_held_out, tile_size
    )[0]


def find_sets_containing_pairs(
    pairs: DataFrame,
    members: DataFrame,
    set_id: str,
    member: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row for each given pair (``first``, ``second``) and each set that contains it.

    Oversized sets are not expanded. They are joined on the first member, then semi-joined on the second.
    """
    pairs, members = pairs.select("first", "second"), members.select(set_id, member)
    oversized = members.groupBy(set_id).count().filter(col("count") > tile_size)
    small, large = (
        join_dimension(members, oversized, set_id, how)
        for how in ("left_anti", "left_semi")
    )
    expanded = join_dimension(
        member_pairs(small, [set_id], member, tile_size),
        pairs,
        ["first", "second"],
        "left_semi",
    )
    candidates = large.toDF(set_id, "first").join(pairs, "first")
    return union_by_name(
        [
            expanded,
            candidates.join(
                large.toDF(set_id, "second"), [set_id, "second"], "left_semi"
            ),
        ]
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each pair (``first``, ``second``) into two (``member``, ``partner``) rows, one per direction."""
    directions = array(
        struct(col("first").alias("member"), col("second").alias("partner")),
        struct(col("second").alias("member"), col("first").alias("partner")),
    )
    return pairs.select(inline(directions), "*").drop("first", "second")


def top_partners(
    members: DataFrame,
    set_id: str,
    member: str,
    n: int,
    min_count: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the top ``n`` partners per ``member`` by ``shared`` set count, breaking ties by smallest ``partner``."""
    counts, held = _count_cooccurrences(
        members, set_id, member, min_count, _SETS_HELD_AS_BITS, tile_size
    )
    top_df = _select_top_partners(symmetrize_pairs(counts), "member", n)
    if held is None or len(held.sizes) < min_count:
        return top_df
    masks = held.masks.filter(held.in_common("mask", "mask") >= min_count)
    masks, metrics = materialize_with_metrics(
        masks, "masks", kinds=approx_count_distinct("mask")
    )
    prune = metrics["kinds"] > _FEW_MASKS
    top_df = materialize(top_df, "partners") if prune else top_df
    candidates = union_by_name(
        [
            top_df,
            _find_partners_by_mask(
                _HeldOutSets(held.sizes, masks), top_df, n, min_count, prune
            ),
        ]
    )
    return _select_top_partners(
        candidates.groupBy("member", "partner").agg(F.max("shared").alias("shared")),
        "member",
        n,
    )


def _select_top_partners(partners: DataFrame, key_col: str, n: int) -> DataFrame:
    return top_per_key(partners, [key_col], n, desc("shared"), "partner")


def _find_partners_by_mask(
    held: _HeldOutSets, known: DataFrame, n: int, min_count: int, prune: bool
) -> DataFrame:
    """Find partners that could enter the ``known`` top-N lists based on held-out sets alone.

    Members with equal masks differ only by ID here, so each mask is represented by its first ``n + 1`` members; the
    extra one allows for dropping self-pairs. With ``prune``, each mask gets a cutoff (``bar``) that partners must
    meet: the worst Nth-ranked entry among its members, tightened by an initial search of the members in the most sets.
    """
    masks = held.masks
    sort_key = struct((-col("shared")).alias("lack"), "partner")
    representatives = top_per_key(masks, ["mask"], n + 1, "member").select(
        col("member").alias("partner"),
        col("mask").alias("partner_mask"),
        held.in_common("mask", "mask").alias("sets"),
        explode(held.bits("mask")).alias("bit"),
    )

    def find_top_matches(cutoffs: DataFrame, partners: DataFrame) -> DataFrame:
        min_overlap = (
            coalesce(-col("bar.lack"), lit(min_count)) if prune else lit(min_count)
        )
        matches = _join_on_mask_overlap(
            held, cutoffs.withColumn("needed", min_overlap), partners
        )
        eligible = (
            matches.filter(~null_to_false(sort_key > col("bar"))) if prune else matches
        )
        return _select_top_partners(
            eligible.select("mask", "partner", "shared").distinct(), "mask", n + 1
        )

    cutoffs = masks.select("mask").distinct()
    if prune:
        member_cutoffs = known.filter(col("place") == n).select(
            "member", sort_key.alias("bar")
        )
        loosest_cutoff = when(count("bar") == count("*"), F.max("bar")).alias("bar")
        cutoffs = (
            masks.join(member_cutoffs, "member", "left")
            .groupBy("mask")
            .agg(loosest_cutoff)
        )
        seeds = top_per_key(
            representatives,
            ["bit"],
            _SEEDS_PER_PLACE * (n + 1),
            desc("sets"),
            "partner",
        )
        seed_cutoffs = (
            find_top_matches(cutoffs, seeds)
            .filter(col("place") == n + 1)
            .select("mask", sort_key.alias("bar"))
        )
        cutoffs = materialize(
            union_by_name([cutoffs, seed_cutoffs])
            .groupBy("mask")
            .agg(F.min("bar").alias("bar")),
            "bars",
        )
    partner_lists = (
        find_top_matches(cutoffs, representatives)
        .groupBy("mask")
        .agg(collect_list(struct("partner", "shared")).alias("partners"))
    )
    candidates = join_dimension(masks, partner_lists, "mask").select(
        "member", inline("partners")
    )
    return candidates.filter(col("member") != col("partner"))


def _join_on_mask_overlap(
    held: _HeldOutSets, probes: DataFrame, partners: DataFrame
) -> DataFrame:
    """Join each probe mask to partners sharing at least ``needed`` sets. A pair may appear more than once.

    Uses prefix filtering: any match shares a set outside the probe's ``needed - 1`` largest, so those are skipped.
    """
    bits = held.bits("mask")
    prefix_bits = F.slice(bits, 1, greatest(F.size(bits) - col("needed") + 1, lit(0)))
    num_tiles = lit([ceil(size / _MASK_TILE_SIZE) for size in held.sizes])[col("bit")]
    tile_index = explode(sequence(lit(0), num_tiles - 1))
    join_keys = ["bit", "_row", "_column"]
    left = probes.withColumn("bit", explode(prefix_bits)).withColumn(
        "_row", pmod(F.hash("mask"), num_tiles)
    )
    right = partners.withColumn("_column", pmod(F.hash("partner"), num_tiles))
    return (
        spread(left.withColumn("_column", tile_index), *join_keys)
        .join(spread(right.withColumn("_row", tile_index), *join_keys), join_keys)
        .withColumn("shared", held.in_common("mask", "partner_mask"))
        .filter(col("shared") >= col("needed"))
    )
