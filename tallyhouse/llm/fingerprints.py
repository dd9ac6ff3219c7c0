"""Fingerprints for paragraph-level diffs between two versions of a text, using only DataFrame operations.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of paragraph digests. Each
digest is inserted into three cells, each of which stores a count, the XOR of its digests and the XOR of their
checksums. Subtracting two tables cancels the shared paragraphs. The difference is decoded by peeling: recover the
digest from each pure cell (one with a single digest), remove it from all its cells, and repeat until the table is
empty. If peeling stalls, the difference exceeds the table's capacity and both tables are rebuilt with more cells.

All operations are row-local, so there is no shuffle. Only non-empty cells are stored, and they are aggregated by
sorting, so a text of n paragraphs costs O(n log n) regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.texts import (
    WORD_PATTERN,
    bind_once,
    quoted,
    exclude_columns,
    extract_words,
)

# Initial number of cells in each of the three subtables, enough to decode a difference of about 30 paragraphs.
INITIAL_WIDTH = 16
_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 12
_MAX_PEELING_STEPS = 24

_CELLS_SCHEMA = "array<struct<cell: int, n: int, digests: bigint, checks: bigint>>"
_COMPARISON_COLUMNS = (
    "fingerprint",
    "other_fingerprint",
    "likeness",
    "removed",
    "added",
    "n_cells",
    "is_decoded",
)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of the lines in ``text`` that contain a word. Null gives an empty array."""
    paragraphs = F.filter(
        split(coalesce(text, lit("")), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(text: Column) -> Column:
    """Serialise the initial-size IBLT of ``text`` to a string of at most 48 cells; empty if it has no paragraphs."""
    return _serialize_cells(_table(paragraph_digests(text), lit(INITIAL_WIDTH)))


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints into ``removed`` and ``added`` digests, with ``is_decoded`` true if complete.

    The original texts are not required. If the difference is too large to decode, use ``compare_versions`` on them.
    """
    return _decode_result(
        _peel(
            _subtract(_deserialize_cells(old), _deserialize_cells(new)),
            lit(INITIAL_WIDTH),
        )
    )


def compare_versions(
    docs: DataFrame, text: str, other_text: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compare two text columns and return the ``keep`` columns, ``fingerprint``, ``other_fingerprint`` and the diff.

    ``removed`` and ``added`` are the sorted digests of paragraphs found only in ``text`` and only in ``other_text``,
    respectively. ``likeness`` is the Jaccard similarity of the two paragraph sets. ``n_cells`` is the final table
    size; ``is_decoded`` is false only if decoding also failed at the maximum size.

    Null text is treated as empty, two empty texts have likeness 1, and duplicate paragraphs count once. Duplicate
    rows are preserved, and output columns replace ``keep`` columns of the same name. Empty input gives empty output.
    A text of n paragraphs costs O(n log n) for each table size tried.
    """
    return docs.select(
        *map(quoted, exclude_columns(keep, _COMPARISON_COLUMNS)),
        inline(compare_texts(quoted(text), quoted(other_text)))
    )


def compare_texts(text: Column, *others: Column) -> Column:
    """Return an array of ``compare_versions`` results for ``text`` against each of ``others``, reading each once."""

    def with_table(digests: Column) -> Column:
        return struct(
            digests.alias("digests"), _table(digests, lit(INITIAL_WIDTH)).alias("table")
        )

    versions = transform(transform(array(text, *others), paragraph_digests), with_table)
    return bind_once(
        versions,
        lambda arr: transform(
            F.slice(arr, 2, len(others)), lambda other: _compare_digests(arr[0], other)
        ),
    )


def _compare_digests(old: Column, new: Column) -> Column:
    def retry(state: Column, _: Column) -> Column:
        next_width = state["width"] * _GROWTH_FACTOR
        next_state = _peel(
            _subtract(
                _table(old["digests"], next_width), _table(new["digests"], next_width)
            ),
            next_width,
        )
        return when(size(state["cells"]) == 0, state).otherwise(next_state)

    def build_result(state: Column) -> Column:
        diff = _decode_result(state)
        n_old = size(old["digests"])
        n_common = n_old - size(state["removed"])
        n_union = n_old + size(state["added"])
        similarity = coalesce(try_divide(n_common, n_union), lit(1.0))
        values = (
            _serialize_cells(old["table"]),
            _serialize_cells(new["table"]),
            similarity,
            diff["removed"],
            diff["added"],
        )
        values += (state["width"] * _NUM_SUBTABLES, diff["is_decoded"])
        return struct(
            *(value.alias(name) for name, value in zip(_COMPARISON_COLUMNS, values))
        )

    first_attempt = _peel(_subtract(old["table"], new["table"]), lit(INITIAL_WIDTH))
    return aggregate(
        sequence(lit(2), lit(_MAX_ATTEMPTS)), first_attempt, retry, build_result
    )


def _make_cell(cell: Column, n: Column, digests: Column, checksums: Column) -> Column:
    return struct(
        cell.alias("cell"),
        n.alias("n"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return xxhash64(digest)


def _cell_entries(digests: Column, sign: int, width: Column) -> Column:
    """Return one cell entry per digest and subtable, with ``sign`` as its count."""

    def build_entries(digest: Column) -> Column:
        cells = (
            pmod(xxhash64(lit(s), digest), width).cast("int") + s * width
            for s in range(_NUM_SUBTABLES)
        )
        return array(
            *(_make_cell(cell, lit(sign), digest, _checksum(digest)) for cell in cells)
        )

    return flatten(transform(digests, build_entries))


def _aggregate_cells(entries: Column) -> Column:
    """Aggregate the entries into one per cell, sorted by cell index, dropping cells that cancel to zero."""

    def combine(acc: Column, entry: Column) -> Column:
        digests, checksums = (
            acc[field].bitwiseXOR(entry[field]) for field in ("digests", "checks")
        )
        return _make_cell(acc["cell"], acc["n"] + entry["n"], digests, checksums)

    def reduce_by_cell(sorted_entries: Column) -> Column:
        def reduce_groups(starts: Column) -> Column:
            def reduce_group(start: Column, group_idx: Column) -> Column:
                length = (
                    coalesce(get(starts, group_idx + 1), size(sorted_entries)) - start
                )
                return aggregate(
                    F.slice(sorted_entries, start + 2, length - 1),
                    sorted_entries[start],
                    combine,
                )

            return transform(starts, reduce_group)

        starts = transform(
            sorted_entries,
            lambda e, i: when(
                ~e["cell"].eqNullSafe(get(sorted_entries, i - 1)["cell"]), i
            ),
        )
        return bind_once(array_compact(starts), reduce_groups)

    return F.filter(
        bind_once(sort_array(entries.cast(_CELLS_SCHEMA)), reduce_by_cell),
        lambda c: (c["n"] != 0) | (c["checks"] != 0),
    )


def _table(digests: Column, width: Column) -> Column:
    return _aggregate_cells(_cell_entries(digests, 1, width))


def _subtract(old: Column, new: Column) -> Column:
    return _aggregate_cells(
        concat(
            old,
            transform(
                new, lambda c: _make_cell(c["cell"], -c["n"], c["digests"], c["checks"])
            ),
        )
    )


def _peel(cells: Column, width: Column) -> Column:
    """Peel a table into a struct of the remaining ``cells``, the ``removed`` and ``added`` digests, and ``width``."""

    def make_state(
        remaining: Column, removed: Column, added: Column, is_stuck: Column
    ) -> Column:
        fields = {
            "cells": remaining,
            "removed": removed,
            "added": added,
            "is_stuck": is_stuck,
            "width": width,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def peel_once(state: Column, _: Column) -> Column:
        def find_pure_digests(sign: int) -> Column:
            pure_cells = F.filter(
                state["cells"],
                lambda c: (c["n"] == sign) & (c["checks"] == _checksum(c["digests"])),
            )
            return array_distinct(pure_cells["digests"])

        def remove_digests(decoded: Column) -> Column:
            remaining = _aggregate_cells(
                concat(
                    state["cells"],
                    _cell_entries(decoded[0], -1, width),
                    _cell_entries(decoded[1], 1, width),
                )
            )
            removed = concat(state["removed"], decoded[0])
            added = concat(state["added"], decoded[1])
            next_state = make_state(remaining, removed, added, lit(False))
            return when(size(flatten(decoded)) > 0, next_state).otherwise(
                state.withField("is_stuck", lit(True))
            )

        return when(state["is_stuck"], state).otherwise(
            bind_once(
                array(find_pure_digests(1), find_pure_digests(-1)), remove_digests
            )
        )

    empty = array().cast("array<bigint>")
    return aggregate(
        sequence(lit(1), lit(_MAX_PEELING_STEPS)),
        make_state(cells, empty, empty, lit(False)),
        peel_once,
    )


def _decode_result(state: Column) -> Column:
    def build_result(final_state: Column) -> Column:
        diff_columns = (
            sort_array(final_state[name]).alias(name) for name in ("removed", "added")
        )
        return struct(
            *diff_columns, (size(final_state["cells"]) == 0).alias("is_decoded")
        )

    return bind_once(state, build_result)


def _serialize_cells(cells: Column) -> Column:
    serialized = transform(
        cells,
        lambda c: concat_ws(
            ":", c["cell"], c["n"], F.hex(c["digests"]), F.hex(c["checks"])
        ),
    )
    return array_join(serialized, " ")


def _deserialize_cells(serialized: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        digests, checksums = (conv(fields[i], 16, -10).cast("bigint") for i in (2, 3))
        return _make_cell(
            fields[0].cast("int"), fields[1].cast("int"), digests, checksums
        )

    return transform(
        extract_words(serialized), lambda cell_str: parse_cell(split(cell_str, ":"))
    )
