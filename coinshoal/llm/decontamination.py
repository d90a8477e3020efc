"""Detect benchmark contamination in documents using only built-in Spark functions.

A window of an item's length slides over each document word by word. Windows and items are bags of
weighted word shingles, with 64-bit SimHash fingerprints (Charikar, 2002). An index over blocks of the
items' fingerprints returns every item within a Hamming radius of a window (Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing", 2012). Each candidate pair is then verified
with the exact weighted Jaccard similarity of the two bags.

Similar bags can have fingerprints any distance apart, so a radius search alone can miss matches. A window
is therefore also compared with items outside the radius if it contains one of their anchors: a small set of
shingles of which every match must contain at least one (prefix filtering; Chaudhuri, Ganti and Kaushik,
2006). Together, the two searches have no false negatives.

A window with too few shingles that occur in the benchmark cannot reach the similarity threshold for any
item. Nearly all windows are pruned this way before fingerprinting, without affecting the result.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from coinshoal.functions.literals import map_lookup_sql
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.llm.documents import (
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    join_on_key,
    select_keyed_texts,
    materialize_and_maybe_broadcast,
    drop_rejected,
)
from coinshoal.operators.skew import lookup
from coinshoal.sources.scratch import materialize, snapshot

# Uppercasing normalizes more variants than lowercasing: both "Ma\u00dfe" and "MASSE" become "MASSE".
_WORDS_SQL = r"regexp_extract_all(upper(text), r'[\p{L}\p{M}\p{N}]++', 0)"
# Weight of a shingle found in at most one item. It drops by 1 each time the item count doubles, to a minimum of 1.
_MAX_WEIGHT = 8
_FINGERPRINT_BITS = 64
# At 80% similarity, the window and item fingerprints differ in about ten bits.
_INDEX_RADIUS = 14
_FINGERPRINT_XOR_SQL = "fingerprint ^ item_fingerprint"


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection. A match requires a similarity of at least ``percent``.

    Setting ``radius`` also limits the Hamming distance between fingerprints, which misses some edited copies.
    ``n_blocks`` only trades index size against the number of candidates.
    """

    percent: int = 80
    shingle_words: int = 5
    radius: int | None = None
    n_blocks: int = 5

    def __post_init__(self):
        is_valid_index = (
            self.index_radius >= 0 and 2 <= self.n_blocks <= _FINGERPRINT_BITS
        )
        if not (is_valid_index and 0 < self.percent <= 100 and self.shingle_words > 0):
            raise ValueError(f"out of range: {self}")

    @property
    def index_radius(self) -> int:
        """The maximum Hamming distance covered by the index."""
        return _INDEX_RADIUS if self.radius is None else self.radius

    @property
    def block_radius(self) -> int:
        """The per-block radius. Fingerprints within ``index_radius`` are this close in at least one block."""
        return self.index_radius // self.n_blocks

    @property
    def blocks(self) -> list[range]:
        """The bit range of each fingerprint block."""
        return [
            range(*bounds)
            for bounds in pairwise(
                _FINGERPRINT_BITS * i // self.n_blocks for i in range(self.n_blocks + 1)
            )
        ]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best window for each matching pair of document and benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``text_crc``, ``item_id``,
    ``similarity``, the Hamming ``distance``, and the window's ``first_word`` (zero-based; ties go to the
    earliest). Words are case-insensitive runs of letters and digits. An item shorter than a shingle is
    treated as one shingle, and a document shorter than an item as one window.

    Texts are not truncated. Null texts and texts without words never match. Null ids are treated as regular
    ids, duplicate rows count once, and any text with a given ``item_id`` can match for that item. Other
    columns are ignored, and either input may be empty.
    """
    items = (
        benchmark.selectExpr("item_id", f"{_WORDS_SQL} AS words")
        .filter("size(words) > 0")
        .distinct()
    )
    items = items.selectExpr(
        "*",
        "xxhash64(item_id, words) AS item",
        f"least(size(words), {config.shingle_words}) AS width",
    )
    items = snapshot(
        items,
        widths=collect_set("width"),
        n_words=expr("coalesce(sum(size(words)), 0)"),
    )
    texts = select_keyed_texts(docs)
    n_words = items.measures["n_words"]
    matches = (
        _find_matching_windows(
            texts, items.frame.filter(col("width") == width), n_words, width, config
        )
        for width in items.measures["widths"] or [config.shingle_words]
    )
    best_match = expr(
        "min_by(struct(similarity, distance, first_word), (-similarity, first_word, distance)) AS best"
    )
    return (
        reduce(DataFrame.union, matches)
        .groupBy(*DOC_KEY_COLUMNS, "item_id")
        .agg(best_match)
        .select(*DOC_KEY_COLUMNS, "item_id", "best.*")
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matching ``item_ids`` and maximum ``similarity``."""
    agg_exprs = aliased_exprs(
        item_ids="sort_array(collect_set(item_id))", similarity="max(similarity)"
    )
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(*agg_exprs)
    )
    return join_on_key(
        select_keyed_texts(docs).select(*DOC_KEY_COLUMNS), matches_by_doc, "left"
    ).selectExpr(
        "doc_id",
        "similarity IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all columns."""
    return drop_rejected(docs, find_benchmark_matches(docs, benchmark, config))


def with_long_lines(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Return the items plus a row, with the same ``item_id``, for each line of at least ``min_words`` words.

    Use this after a step that removes lines, which may leave only fragments of an item in a document.
    """
    lines = benchmark.selectExpr("item_id", r"explode(split(text, '\n')) AS text")
    return benchmark.select("item_id", "text").union(
        lines.filter(f"size({_WORDS_SQL}) >= {min_words}")
    )


def _find_matching_windows(
    texts: DataFrame,
    items: DataFrame,
    n_item_words: int,
    width: int,
    config: ContaminationConfig,
) -> DataFrame:
    """Return all windows that match one of ``items``, using shingles of ``width`` words."""
    item_shingles = _explode_shingles(items, width).selectExpr(
        "item", "item_id", f"size(words) - {width - 1} AS size", "shingle"
    )
    weight_sql = (
        f"greatest({_MAX_WEIGHT} - floor(log2(count(DISTINCT struct(item_id)))), 1)"
    )
    shingle_stats = materialize_and_maybe_broadcast(
        item_shingles.groupBy("shingle").agg(
            *aliased_exprs(weight=weight_sql, sizes="collect_set(size)")
        )
    )
    weights = shingle_stats.drop("sizes")
    item_fingerprints = materialize(_compute_fingerprints(item_shingles, weights))
    candidate_windows = materialize_and_maybe_broadcast(
        _find_candidate_windows(texts, shingle_stats.drop("weight"), width, config)
    )
    windows = materialize(
        _compute_fingerprints(
            _explode_window_shingles(texts, candidate_windows, width), weights
        )
    )

    candidates = _find_hamming_candidates(windows, item_fingerprints, config)
    if config.radius is None:
        candidates = candidates.unionByName(
            _find_anchor_candidates(windows, item_fingerprints, config)
        )

    item_bags = item_fingerprints.selectExpr(
        "item", "item_id", "bag AS item_bag", "total AS item_total"
    )
    min_weights_sql = "map_zip_with(bag, item_bag, (shingle, here, there) -> least(coalesce(here, 0L), coalesce(there, 0L)))"
    intersection_sql = f"explode(array(aggregate(map_values({min_weights_sql}), 0L, (sum, weight) -> sum + weight))) AS common"
    overlaps = lookup(
        candidates, broadcast_if_small(item_bags, 2 * n_item_words), "item"
    ).selectExpr("*", intersection_sql)
    return overlaps.filter(
        f"100 * common >= {config.percent} * (total + item_total - common)"
    ).selectExpr(
        *DOC_KEY_COLUMNS,
        "item_id",
        "first_word",
        "distance",
        "common / (total + item_total - common) AS similarity",
    )


def _find_hamming_candidates(
    windows: DataFrame, item_fingerprints: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Pair each window with every same-size ``item`` within the index radius, adding the Hamming ``distance``."""
    block_conditions = (
        f"bit_count({_block_value_sql(block, _FINGERPRINT_XOR_SQL)}) <= {config.block_radius}"
        for block in config.blocks
    )
    return (
        lookup(
            _explode_fingerprint_blocks(windows, config),
            materialize_and_maybe_broadcast(
                _build_hamming_index(item_fingerprints, config)
            ),
            ["block_key", "size"],
        )
        .withColumn("distance", expr(f"bit_count({_FINGERPRINT_XOR_SQL})"))
        # A pair can match on several blocks; keep only the first to avoid duplicates.
        .filter(
            f"distance <= {config.index_radius} AND array_position(array({', '.join(block_conditions)}), true) = block_no + 1"
        )
        .select(*windows.columns, "item", "distance")
    )


def _find_anchor_candidates(
    windows: DataFrame, item_fingerprints: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Like ``_find_hamming_candidates``, but for items outside the radius with an anchor shingle in the window."""
    window_key = (*DOC_KEY_COLUMNS, "size", "first_word")
    window_shingles = windows.selectExpr(
        *window_key, "fingerprint", "explode(map_keys(bag)) AS shingle"
    )
    pairs = (
        lookup(
            window_shingles,
            materialize_and_maybe_broadcast(
                _select_anchor_shingles(item_fingerprints, config)
            ),
            ["shingle", "size"],
        )
        .selectExpr(
            *window_key, "item", f"bit_count({_FINGERPRINT_XOR_SQL}) AS distance"
        )
        .filter(f"distance > {config.index_radius}")
    )
    return join_on_key(
        windows, materialize_and_maybe_broadcast(pairs.distinct()), key=window_key
    )


def _select_anchor_shingles(
    item_fingerprints: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Select enough of each item's highest-weight shingles that the rest cannot reach the similarity threshold."""
    weight_window = Window.partitionBy("item").orderBy("weight", "shingle")
    return (
        item_fingerprints.selectExpr(
            "item", "size", "total", "fingerprint", "explode(bag) AS (shingle, weight)"
        )
        .withColumn("so_far", F.sum("weight").over(weight_window))
        .filter(f"100 * so_far >= {config.percent} * total")
        .selectExpr("shingle", "size", "item", "fingerprint AS item_fingerprint")
    )


def _shingle_positions_sql(width: int) -> str:
    return f"IF(size(words) >= {width}, sequence(0, size(words) - {width}), array())"


def _shingle_hash_sql(width: int) -> str:
    return (
        f"xxhash64({', '.join(f'words[place + {offset}]' for offset in range(width))})"
    )


def _explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its start position (``place``) and hash (``shingle``)."""
    return df.selectExpr(
        "*", f"explode({_shingle_positions_sql(width)}) AS place"
    ).withColumn("shingle", expr(_shingle_hash_sql(width)))


def _find_candidate_windows(
    texts: DataFrame,
    benchmark_shingles: DataFrame,
    width: int,
    config: ContaminationConfig,
) -> DataFrame:
    """Find each document's ``windows`` that have an item's ``size`` and enough benchmark shingles to match.

    Shingles absent from the benchmark have the maximum weight, so the fraction of benchmark shingles is an
    upper bound on similarity. Each entry covers the windows of one ``length`` that start between
    ``earliest`` and ``latest``, inclusive.
    """
    shingles = _explode_shingles(
        texts.selectExpr(*DOC_KEY_COLUMNS, f"{_WORDS_SQL} AS words"), width
    )
    shingles = shingles.selectExpr(
        *DOC_KEY_COLUMNS, f"size(words) - {width - 1} AS n_shingles", "place", "shingle"
    )
    agg_exprs = aliased_exprs(
        hits="sort_array(collect_set(place))",
        sizes="array_distinct(flatten(collect_set(sizes)))",
    )
    # For each hit, bound the start of windows that have it as their first hit and contain enough hits.
    bounds = aliased_exprs(
        last_needed=f"get(hits, CAST(hit_no + ({config.percent}L * length + 99) div 100 - 1 AS int))",
        earliest="greatest(last_needed - length + 1, get(hits, hit_no - 1) + 1, 0)",
        latest="least(hit, n_shingles - length)",
    )
    return (
        lookup(shingles, benchmark_shingles, "shingle")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(*agg_exprs, *aliased_exprs(n_shingles="max(n_shingles)"))
        .selectExpr("*", "explode(sizes) AS size")
        .selectExpr(
            "*",
            "least(size, n_shingles) AS length",
            "posexplode(hits) AS (hit_no, hit)",
        )
        .select("*", *bounds)
        .filter("last_needed IS NOT NULL AND earliest <= latest")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            *aliased_exprs(
                windows="collect_list(struct(size, length, earliest, latest))"
            )
        )
    )


def _explode_window_shingles(
    texts: DataFrame, candidate_windows: DataFrame, width: int
) -> DataFrame:
    """Return one row per shingle of each window from ``_find_candidate_windows``."""
    candidate_texts = join_on_key(texts, candidate_windows).dropDuplicates(
        list(DOC_KEY_COLUMNS)
    )
    # Exploding a single-element array keeps the optimizer from splitting the text again for every shingle.
    return (
        candidate_texts.selectExpr(
            *DOC_KEY_COLUMNS, "windows", f"explode(array({_WORDS_SQL})) AS words"
        )
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "windows",
            f"transform({_shingle_positions_sql(width)}, place -> {_shingle_hash_sql(width)}) AS shingles",
        )
        .selectExpr("*", "inline(windows)")
        .selectExpr("*", "explode(sequence(earliest, latest)) AS first_word")
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "size",
            "first_word",
            "explode(slice(shingles, first_word + 1, length)) AS shingle",
        )
    )


def _compute_fingerprints(shingles: DataFrame, weights: DataFrame) -> DataFrame:
    """Group by all columns but ``shingle`` and compute the weighted ``bag``, its ``total`` and SimHash ``fingerprint``."""
    group_columns = [name for name in shingles.columns if name != "shingle"]
    shingle_counts = lookup(
        shingles.groupBy(*group_columns, "shingle").count(), weights, "shingle", "left"
    )
    weighted_shingles = shingle_counts.withColumn(
        "weight", expr(f"count * coalesce(weight, {_MAX_WEIGHT})")
    )
    bit_exprs = map(
        "IF(2 * sum(weight * getbit(shingle, {0})) > sum(weight), shiftleft(1L, {0}), 0L)".format,
        range(_FINGERPRINT_BITS),
    )
    return weighted_shingles.groupBy(group_columns).agg(
        *aliased_exprs(
            bag="map_from_entries(collect_list(struct(shingle, weight)))",
            total="sum(weight)",
            fingerprint=f"aggregate(array({', '.join(bit_exprs)}), 0L, (bits, bit) -> bits | bit)",
        )
    )


def _block_value_sql(block: range, fingerprint: str) -> str:
    return (
        f"(shiftrightunsigned({fingerprint}, {block.start}) & {(1 << len(block)) - 1}L)"
    )


def _explode_fingerprint_blocks(
    fingerprints: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return one row per ``fingerprint`` block, with a ``block_key`` encoding the block's value and index."""
    key_exprs = (
        f"{_block_value_sql(block, 'fingerprint')} * {_FINGERPRINT_BITS} + {block_no}"
        for block_no, block in enumerate(config.blocks)
    )
    return fingerprints.selectExpr(
        "*", f"posexplode(array({', '.join(key_exprs)})) AS (block_no, block_key)"
    )


def _build_hamming_index(
    item_fingerprints: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Index each item by every value within the block radius of one of its fingerprint blocks."""

    def build_flip_masks(block: range) -> list[int]:
        bit_masks = [_FINGERPRINT_BITS << bit for bit in range(len(block))]
        return [
            sum(subset)
            for n_flipped in range(config.block_radius + 1)
            for subset in combinations(bit_masks, n_flipped)
        ]

    flip_masks_sql = map_lookup_sql(
        dict(enumerate(map(build_flip_masks, config.blocks))),
        "array<bigint>",
        "block_no",
    )
    entries = _explode_fingerprint_blocks(item_fingerprints, config).selectExpr(
        "*", f"explode({flip_masks_sql}) AS flip"
    )
    return entries.selectExpr(
        "block_key ^ flip AS block_key",
        "size",
        "item",
        "fingerprint AS item_fingerprint",
    )
