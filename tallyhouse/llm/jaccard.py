"""An exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Deduplicate identical shingle sets and apply an extended prefix filter in hash order: similar sets must share
   several of their smallest hashes. This shuffles under a third of all shingles and prunes most sets.
2. Count shingle frequencies over the remaining sets in a second shuffle. Keep only shared shingles, since no others
   can be in an intersection, and prune sets that have too few of them.
3. Apply a prefix filter in frequency order: similar sets must share one of their rarest shingles. Label each prefix
   shingle with the lowest-numbered set that contains it; sets with the same label form a candidate group (``circle``).
   Shingles from one passage therefore yield one group, a cluster of near-duplicates falls almost entirely in its first
   group, and groups do not merge transitively.
4. Split each group into bands by set size, and each band into blocks. A tile is a pair of blocks, so its size is
   bounded regardless of cluster size. Each pair of sets is compared in one tile only, in the first group they share.
5. Prefilter each tile using only sizes and bitmaps, which give an upper bound on each overlap. Join the sorted shingle
   arrays onto the remaining sets and compute exact intersections.
6. Emit local components and link counts per tile, never individual pairs, and merge them with connected components.

Sets are identified by 128-bit hashes and shingles by 56-bit hashes. The result is exact barring hash collisions.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.shingles import shingle_hashes, is_run_start
from tallyhouse.llm.texts import (
    map_texts,
    pack_binary,
    pieces,
    quoted,
    release_memory,
    unpack_binary,
    unique_column_name,
)
from tallyhouse.llm.tiles import bitmap_signatures, join_tile, prefilter_tile
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.membership import bloom_filter_join
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.operators.skew import DEFAULT_MIN_ROWS, MIN_ROWS_SETTING, lookup_join
from tallyhouse.sources.workspace import Scratch

# Per-task memory budgets, in shingles: one for a counting bucket and one for a block.
_SHINGLES_PER_BUCKET = 2_000_000
_SHINGLES_PER_BLOCK = 500_000
# With more buckets than this, each task processes several sequentially and Spark spills the pending ones.
_MOST_TASKS = 100_000
# Larger rows and batches grow an executor's heap and buffer pools, and that memory is not released.
_ROW_BYTES, _BATCH_ROWS = 2**15, 2**14

_PREFIX_SCHEMA = "set_id binary, size long, hashes binary"
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2**24)}
_PREFIX_EXTENSION_DIVISOR = 10
_HASH_BITS = 56
_SET_ID_DTYPE = np.dtype([("high", np.int64), ("low", np.int64)])

# Frequent shingles are counted in a sample and salted across all buckets. This affects performance, not results.
_SAMPLED_OCCURRENCES = 50
_MAX_FREQUENT_SHINGLES = 200_000


def cluster_by_jaccard(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    width: int = 5,
    min_percent: int = 80,
    block_size: int = 256,
) -> DataFrame:
    """Cluster documents by linking those whose ``width``-word shingle sets have at least ``min_percent`` Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component), ``n_links`` (the number of other rows it links to directly), ``row_key`` and ``is_first``, which marks
    the component's representative document. ``block_size`` is the target number of sets per block.

    A text with fewer than ``width`` words is a single shingle. A null text or one without words has an empty set and
    matches nothing. Duplicate rows match each other. Null ids sort last. Other columns are ignored, and empty input
    gives empty output. A very long text uses eight bytes per word and is never split across tasks.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100.")
    rows = docs.select(
        quoted(doc_id).alias("doc_id"),
        quoted(text).alias("text"),
        _row_key(doc_id, text).alias("key"),
    )
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        prefixes = map_texts(
            rows,
            "text",
            ["doc_id", "key"],
            partial(_compute_prefixes, width, min_percent),
            _PREFIX_SCHEMA,
        )
        members, [n_prefix_shingles] = scratch.save_measured(
            prefixes, F.sum(length("hashes") / 8), options=_SMALL_ROW_GROUP_OPTIONS
        )
        sets = scratch.save(
            members.filter(col("size") > 0)
            .groupBy("set_id", "size")
            .agg(
                count("*").alias("n_docs"),
                F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first"),
            )
        )
        frequent = _frequent_shingles(rows.select("text"), width)
        shared = _shared_shingles(
            members.select("hashes", "set_id"),
            _load_shingle_sets,
            n_prefix_shingles,
            *frequent,
        )
        # Double the estimate: most of these shingles are shared, and shared shingles take twice the memory to count.
        prefiltered, [load] = scratch.save_measured(
            _filter_by_prefix_overlap(shared, sets, min_percent), 2 * F.sum("size")
        )
        texts = bloom_filter_join(
            rows, prefiltered.select("key"), ["key"], "left_semi"
        ).select("text")
        shared = _shared_shingles(
            texts,
            lambda batch: _compute_shingle_sets(batch["text"], width),
            load,
            *frequent,
        )
        candidates = scratch.save(_build_candidates(shared, sets, min_percent))
        edges = scratch.save(_find_edges(candidates, min_percent, block_size, scratch))
        clusters = scratch.save(_assign_clusters(sets, candidates, edges, scratch))
        is_empty = col("size") == 0
        return scratch.keep(
            lookup_join(members.drop("hashes"), clusters, ["set_id"], "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                when(is_empty, col("doc_id"))
                .otherwise(col("first.doc_id"))
                .alias("component_id"),
                zeroifnull("n_links").alias("n_links"),
                col("key").alias("row_key"),
                (is_empty | (col("key") == col("first.key"))).alias("is_first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options: int
) -> DataFrame:
    """Return one representative row of ``docs``, unchanged, for each component found by ``cluster_by_jaccard``.

    Documents without words are all kept. Rows with the same id and text are deduplicated. A row is shuffled only if
    it might be dropped or is repeated.
    """
    key = unique_column_name(docs, "row_key")
    is_representative = col("is_first")
    key_counts = (
        cluster_by_jaccard(docs, text, doc_id, **options)
        .groupBy(col("row_key").alias(key), is_representative)
        .count()
    )
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        duplicate_keys = key_counts.filter(~is_representative | (col("count") > 1))
        duplicate_keys, [n_repeated] = scratch.save_measured(
            duplicate_keys, count_if(is_representative)
        )
        scratch.keep(duplicate_keys)
    keyed_docs = docs.withColumn(key, _row_key(doc_id, text))
    deduplicated = bloom_filter_join(
        keyed_docs, duplicate_keys.select(key), [key], "left_anti"
    )
    if n_repeated:
        repeated = lookup_join(
            keyed_docs,
            duplicate_keys.filter(is_representative).select(key),
            [key],
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(deduplicate_by_key(repeated, key))
    return deduplicated.drop(key)


def _row_key(doc_id: str, text: str) -> Column:
    """Build a key from the id and text hash, to distinguish rows with duplicate or null ids."""
    return concat_ws(":", quoted(doc_id).cast("string"), F.hex(xxhash64(quoted(text))))


def _compute_shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[bytes, np.ndarray]]:
    for text in texts.cast(pa.large_binary()).to_pylist():
        hashes = shingle_hashes(text or b"", width)
        yield xxh3_128_digest(hashes.tobytes()), hashes


def _load_shingle_sets(rows: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray]]:
    return zip(
        rows["set_id"].to_pylist(),
        (np.frombuffer(packed, np.int64) for packed in rows["hashes"].to_pylist()),
    )


def _compute_prefixes(
    width: int, min_percent: int, texts: pa.Array
) -> dict[str, tuple]:
    """Return the ``set_id``, ``size`` and extended prefix ``hashes`` of each text's shingle set."""

    def to_prefix_row(set_id: bytes, hashes: np.ndarray) -> tuple[bytes, int, bytes]:
        max_unmatched = len(hashes) * (100 - min_percent) // 100
        return (
            set_id,
            len(hashes),
            hashes[
                : max_unmatched + 1 + len(hashes) // _PREFIX_EXTENSION_DIVISOR
            ].tobytes(),
        )

    return dict(
        zip(
            ("set_id", "size", "hashes"),
            zip(*starmap(to_prefix_row, _compute_shingle_sets(texts, width))),
        )
    )


def _min_overlap(min_percent: int) -> Column:
    return call_function("div", col("size") * min_percent + 99, lit(100))


def _filter_by_prefix_overlap(
    shared: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return a document ``key`` and the ``size`` for each set whose prefix has enough shared shingles to match.

    The prefix length is the maximum number of unmatched shingles, plus an extension of a tenth of the set size plus
    one. Two matching sets therefore share at least as many prefix shingles as the smaller set's extension.
    """
    shared_counts = shared.groupBy("set_id").count().join(sets, "set_id")
    return shared_counts.filter(
        col("count") * _PREFIX_EXTENSION_DIVISOR > _min_overlap(min_percent)
    ).select("first.key", "size")


def _frequent_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles estimated to be too frequent for one bucket, and their estimated document counts."""
    min_docs = int(texts.sparkSession.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    fraction = min(1.0, _SAMPLED_OCCURRENCES / min_docs)

    def compute_shingles(sample: pa.Array) -> dict[str, list]:
        return {
            "shingles": [hashes for _, hashes in _compute_shingle_sets(sample, width)]
        }

    doc_counts = (
        map_texts(
            texts.sample(fraction, seed=0),
            "text",
            [],
            compute_shingles,
            "shingles array<long>",
        )
        .select(explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(ceil(count("*") / fraction).alias("n"))
    )
    table = (
        doc_counts.filter(col("n") >= min_docs)
        .orderBy(desc("n"), "shingle")
        .limit(_MAX_FREQUENT_SHINGLES)
        .toArrow()
    )
    table = table.sort_by("shingle")
    return table["shingle"].to_numpy(), table["n"].to_numpy()


def _shared_shingles(
    rows: DataFrame,
    extract_sets: Callable[[pa.RecordBatch], Iterator[tuple[bytes, np.ndarray]]],
    n_shingles: float | None,
    frequent_hashes: np.ndarray,
    frequencies: np.ndarray,
) -> DataFrame:
    """Return a (``set_id``, ``shingle``) row for each of a set's shingles that may also occur in another set.

    Sets are extracted from ``rows``, whose first column must be the large payload column. The top bits of each shingle
    hash are replaced by its log frequency, so the rarest shingles sort first.
    """
    # A set's id is shuffled once per bucket it appears in, so use only as many buckets as memory and parallelism need.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_shingles = int(n_shingles or 0)
    n_buckets = max(
        min(parallelism, 1 + n_shingles // 10_000),
        math.ceil(n_shingles / _SHINGLES_PER_BUCKET),
    )
    payload_col = rows.columns[0]

    def estimate_frequency(hashes: np.ndarray) -> np.ndarray:
        if not len(frequent_hashes):
            return np.zeros(len(hashes), np.int64)
        indices = np.searchsorted(frequent_hashes, hashes).clip(
            max=len(frequent_hashes) - 1
        )
        return np.where(
            frequent_hashes[indices] == hashes, np.maximum(frequencies[indices], 2), 0
        )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each chunk's shingles into one row per bucket, with run-length encoded set ids."""
        for chunk in pieces(batches, payload_col, min(n_buckets * _ROW_BYTES, 2**22)):
            sets = dict(extract_sets(chunk))
            set_ids = np.frombuffer(b"".join(sets), _SET_ID_DTYPE)
            hashes = np.concatenate(list(sets.values()))
            owners = np.repeat(np.arange(len(sets)), list(map(len, sets.values())))
            salted_hashes = hashes ^ set_ids["low"][owners]
            buckets = (
                np.where(estimate_frequency(hashes) > 0, salted_hashes, hashes)
                % n_buckets
            ).astype(np.int32)
            order = np.argsort(
                buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            hashes = hashes[order]
            owners = owners[order]
            buckets = buckets[order]
            bucket_offsets = np.append(
                np.flatnonzero(is_run_start(buckets)), len(buckets)
            )
            run_offsets = np.append(
                np.flatnonzero(is_run_start(buckets) | is_run_start(owners)),
                len(buckets),
            )
            yield pa.record_batch(
                {
                    "bucket": buckets[bucket_offsets[:-1]],
                    "hashes": pack_binary(hashes, bucket_offsets),
                    "owners": pack_binary(
                        set_ids[owners[run_offsets[:-1]]],
                        np.searchsorted(run_offsets, bucket_offsets),
                    ),
                    "runs": pack_binary(
                        np.diff(run_offsets).astype(np.int32),
                        np.searchsorted(run_offsets, bucket_offsets),
                    ),
                }
            )

    def find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        hashes = unpack_binary(bucket["hashes"], np.int64)
        run_lengths = unpack_binary(bucket["runs"], np.int32)
        order = np.argsort(hashes)
        is_new_hash = is_run_start(sorted_hashes := hashes[order])
        order = order[
            ~(is_new_hash & np.append(is_new_hash[1:], True))
            | (estimate_frequency(sorted_hashes) > 0)
        ]
        run_indices = np.repeat(
            np.arange(len(run_lengths), dtype=np.int32), run_lengths
        )[order]
        hashes = hashes[order]
        owners = unpack_binary(bucket["owners"], _SET_ID_DTYPE)[run_indices]
        del sorted_hashes
        release_memory()
        order = np.lexsort((owners["low"], owners["high"]))
        # Deduplicate identical sets that came from different chunks.
        order = order[is_run_start(hashes[order]) | _is_set_start(owners[order])]
        hashes, owners = hashes[order], owners[order]
        _, inverse, set_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        frequency = np.where(
            (estimate := estimate_frequency(hashes)) > 0, estimate, set_counts[inverse]
        )
        sort_keys = (3 * np.log2(frequency)).astype(np.int64) << _HASH_BITS | hashes & (
            1 << _HASH_BITS
        ) - 1
        set_ids = pack_binary(owners, np.arange(len(owners) + 1))
        shared = pa.table({"set_id": set_ids, "shingle": sort_keys}).filter(
            frequency > 1
        )
        return pa.Table.from_batches(shared.to_batches(_BATCH_ROWS), shared.schema)

    bucketed = rows.mapInArrow(
        bucket_shingles, "bucket int, hashes binary, owners binary, runs binary"
    )
    by_bucket = bucketed.repartitionById(
        min(n_buckets, max(parallelism, _MOST_TASKS)), "bucket"
    ).groupBy("bucket")
    return by_bucket.applyInArrow(find_shared_in_bucket, "set_id binary, shingle long")


def _is_set_start(set_ids: np.ndarray) -> np.ndarray:
    return is_run_start(set_ids["high"]) | is_run_start(set_ids["low"])


def _build_candidates(
    shared: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the sets that share enough shingles to match, with their sorted shared ``shingles`` and ``prefix`` length.

    Each set gets a compact surrogate key, ``number``, which is only stable once the result is saved.
    """
    shingles_by_set = shared.groupBy("set_id").agg(
        sort_array(collect_list("shingle")).alias("shingles")
    )
    max_unmatched = (size("shingles") - _min_overlap(min_percent)).cast("int")
    candidates = shingles_by_set.join(sets, "set_id").filter(max_unmatched >= 0)
    return candidates.withColumns(
        {"prefix": max_unmatched + 1, "number": monotonically_increasing_id()}
    )


def _find_edges(
    candidates: DataFrame, min_percent: int, block_size: int, scratch: Scratch
) -> DataFrame:
    """Return the ``join_tile`` output: one row for each set and each tile in which it has matches."""
    tiles = _tiles(
        scratch.save(_add_signatures(candidates)), min_percent, block_size, scratch
    )
    return (
        tiles.groupBy("tile")
        .applyInArrow(lambda tile: prefilter_tile(tile, min_percent), tiles.schema)
        .join(candidates.select("number", "n_docs", "shingles"), "number")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: join_tile(tile, min_percent),
            "number long, root long, n_links long",
        )
    )


def _assign_clusters(
    sets: DataFrame, candidates: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each set with its component's representative document (``first``) and its per-document ``n_links``."""
    components = connected_components(edges.select("number", "root"), scratch).toDF(
        "number", "component"
    )
    linked_sets = scratch.save(
        edges.groupBy("number")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "number")
        .join(candidates.select("number", "set_id", "first"), "number")
    )
    representatives = linked_sets.groupBy("component").agg(
        F.min("first").alias("first_linked")
    )
    return sets.join(
        lookup_join(linked_sets.drop("first"), representatives, ["component"]),
        "set_id",
        "left",
    ).select(
        "set_id",
        coalesce("first_linked", "first").alias("first"),
        (zeroifnull("n_links") + col("n_docs") - 1).alias("n_links"),
    )


def _add_signatures(candidates: DataFrame) -> DataFrame:
    """Return the sets whose prefix overlaps another's, with their sorted group ids (``circles``) and ``bitmap`` signature."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_shared = batch["shingles"].value_lengths().to_numpy().astype(np.int64)
            bitmaps = bitmap_signatures(
                batch["shingles"].flatten().to_numpy(), n_shared
            )
            columns = {
                "number": batch["number"],
                "size": batch["size"],
                "n_shared": n_shared,
                "bitmap": bitmaps,
            }
            yield pa.record_batch(columns)

    prefix_shingles = candidates.select(
        "number", explode(F.slice("shingles", 1, col("prefix"))).alias("shingle")
    )
    shingle_groups = prefix_shingles.groupBy("shingle").agg(
        F.min("number").alias("circle"), count("*").alias("n_holders")
    )
    memberships = lookup_join(
        prefix_shingles, shingle_groups.filter(col("n_holders") > 1), ["shingle"]
    )
    groups_by_set = memberships.groupBy("number").agg(
        sort_array(collect_set("circle")).alias("circles")
    )
    schema = "number long, size long, n_shared long, bitmap binary"
    return (
        candidates.select("number", "size", "shingles")
        .mapInArrow(compute_signatures, schema)
        .join(groups_by_set, "number")
    )


def _tiles(
    signed: DataFrame, min_percent: int, block_size: int, scratch: Scratch
) -> DataFrame:
    """Replicate each set to every ``tile`` it belongs to, along with its ``earlier`` candidate groups.

    Matching sets are in the same or adjacent size bands, so each set goes to its own band (``is_home``) and is
    replicated to the band below. Two such replicas need no comparison, nor do two sets whose first group is the same
    earlier one. A band's largest such subgroup (``party``) gets dedicated blocks, paired only with the other blocks.
    """
    home_band = floor(log("size") / (math.log(100 / min_percent) + 1e-6))
    banded = (
        signed.select("*", posexplode("circles").alias("place", "circle"))
        .withColumn("earlier", F.slice("circles", 1, col("place")))
        .withColumn("is_home", explode(array(lit(True), lit(False))))
        .withColumn("band", when(col("is_home"), home_band).otherwise(home_band - 1))
        .withColumn("party", coalesce(get("earlier", 0), when(~col("is_home"), -1)))
        .drop("circles", "place")
    )
    load = greatest(
        lit(1 / block_size), least(col("size") / _SHINGLES_PER_BLOCK, lit(1.0))
    )
    subgroups = banded.groupBy("circle", "band", "party").agg(
        F.sum(load).alias("load"),
        count("*").alias("n_sets"),
        bool_or("is_home").alias("has_home"),
    )
    largest_subgroup = F.max(when(isnotnull("party"), struct("load", "party")))
    bands = scratch.save(
        subgroups.groupBy("circle", "band")
        .agg(
            largest_subgroup["party"].alias("largest_party"),
            ceil(zeroifnull(largest_subgroup["load"])).alias("n_party_blocks"),
            ceil(F.sum("load") - zeroifnull(largest_subgroup["load"])).alias(
                "n_mixed_blocks"
            ),
            (bool_or("has_home") & (F.sum("n_sets") > 1)).alias("has_pairs"),
        )
        .filter(col("has_pairs") & (col("n_mixed_blocks") > 0))
    )
    n_mixed = col("n_mixed_blocks")
    n_dedicated = col("n_party_blocks")
    other_block = col("other_block")
    in_largest_subgroup = col("party") == col("largest_party")
    set_hash = xxhash64("number")
    block = when(in_largest_subgroup, n_mixed + pmod(set_hash, n_dedicated)).otherwise(
        pmod(set_hash, n_mixed)
    )
    n_paired_blocks = when(in_largest_subgroup, n_mixed).otherwise(
        n_mixed + n_dedicated
    )
    return (
        lookup_join(banded, bands, ["circle", "band"])
        .withColumn("other_block", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            concat_ws(
                ":",
                "circle",
                "band",
                least(block, other_block),
                greatest(block, other_block),
            ).alias("tile"),
            signum(block - other_block).cast("int").alias("side"),
            *("is_home", "earlier", "number", "size", "n_shared", "bitmap"),
        )
    )
