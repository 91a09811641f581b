"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

A sketch inserts each paragraph digest into one cell in each of three tables. Subtracting two
sketches cancels their shared paragraphs, regardless of document length. Peeling the pure cells
(those with a single digest) then recovers the paragraphs that differ. If too many differ, decoding
fails and both sketches are rebuilt with more cells.

All operations are built-in column expressions and require no shuffle. A sketch is stored as a
sorted array of its non-empty cells (index, count, digest, check), so a text of n paragraphs costs
O(n log n) regardless of table size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.rows import unwrap_rows, wrap_rows, let

NUM_TABLES = 3
# Cells per table in a fingerprint. Almost always enough to decode up to about 25 differences.
DEFAULT_CELLS = 16
# Longer paragraphs are split so that texts without line breaks can still be compared.
MAX_PARAGRAPH_CHARS = 256

_GROWTH_FACTOR = 4
_MAX_TABLE_SIZE = 2**60
# Peeling takes about log log n steps. Decoding fails if it has not finished within this limit.
_MAX_PEELING_STEPS = 32


def compare_versions(
    df: DataFrame, old: Column | str, new: Column | str, num_cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Diff two texts, adding the `removed` and `added` paragraph digests and a `likeness` score.

    `cells_needed` is the table size at which decoding succeeded. See `reconcile` for details.
    """
    diff_df = wrap_rows(
        df, change=reconcile(paragraph_digests(old), paragraph_digests(new), num_cells)
    )
    fields = ("removed", "added", "likeness", "cells_needed")
    return unwrap_rows(diff_df, **{field: F.col("change")[field] for field in fields})


def split_paragraphs(text: Column | str) -> Column:
    """Split text into non-empty lines, chunked to at most `MAX_PARAGRAPH_CHARS` characters.

    Null text yields an empty array.
    """
    pattern = F.lit(rf"[^\r\n]{{1,{MAX_PARAGRAPH_CHARS}}}+")
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), pattern, 0)


def paragraph_digests(text: Column | str) -> Column:
    """Return the set of paragraph `xxhash64` digests. Order and duplicates are not significant."""
    return F.array_distinct(
        F.transform(split_paragraphs(text), lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(digests: Column, num_cells: int = DEFAULT_CELLS) -> Column:
    """Serialise the sketch of a digest set to a string whose length is bounded by `num_cells`."""

    def serialise_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":", cell["index"], cell["count"], cell["digest"], cell["check"]
        )

    sketch = _build_sketch(digests, F.lit(num_cells).cast("long"))
    return F.concat_ws(" ", F.lit(str(num_cells)), F.transform(sketch, serialise_cell))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints, returning the same struct as `reconcile`.

    Returns null if their table sizes differ or there are too many differences to decode. In that
    case, rebuild both with the same, larger size.
    """
    old_size, new_size = (
        F.substring_index(text, " ", 1).cast("long") for text in (old, new)
    )
    return F.when(
        old_size == new_size,
        _decode_difference(_parse_fingerprint(old), _parse_fingerprint(new), old_size),
    )


def reconcile(old: Column, new: Column, num_cells: int = DEFAULT_CELLS) -> Column:
    """Diff two digest sets, returning a struct (removed, added, likeness, cells_needed).

    Starts with `num_cells` cells per table and retries with larger sketches until peeling succeeds.
    The returned digests are sorted. `likeness` is the Jaccard similarity, or 1 for two empty sets.
    """
    table_sizes = [
        num_cells * _GROWTH_FACTOR**step
        for step in range(60)
        if num_cells * _GROWTH_FACTOR**step <= _MAX_TABLE_SIZE
    ]

    def decode_with_retries(pair: Column) -> Column:
        def try_decode(acc: Column, table_size: Column) -> Column:
            decoded = _decode_difference(
                _build_sketch(pair["old"], table_size),
                _build_sketch(pair["new"], table_size),
                table_size,
            )
            return F.coalesce(acc, decoded)

        null_result = F.lit(None).cast(
            "struct<removed: array<long>, added: array<long>, likeness: double, cells_needed: long>"
        )
        return F.aggregate(
            F.lit(table_sizes).cast("array<long>"), null_result, try_decode
        )

    return let(_named_struct(old=old, new=new), decode_with_retries)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _make_cell(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return _named_struct(index=index, count=count, digest=digest, check=checksum)


def _digests_to_cells(digests: Column, table_size: Column, count: int) -> Column:
    """Return the cell updates that insert (`count` = 1) or remove (`count` = -1) each digest."""

    def digest_to_cells(digest: Column) -> Column:
        indices = [
            F.pmod(F.xxhash64(digest, F.lit(t)), table_size) + t * table_size
            for t in range(NUM_TABLES)
        ]
        return F.array(
            *[
                _make_cell(index, F.lit(count), digest, F.hash(digest))
                for index in indices
            ]
        )

    return F.flatten(F.transform(digests, digest_to_cells))


def _sum_cells(cells: Column) -> Column:
    """Aggregate cells by index and drop those that cancel out."""

    def merge_cells(acc: Column, cell: Column) -> Column:
        digest, checksum = (
            acc[field].bitwiseXOR(cell[field]) for field in ("digest", "check")
        )
        return _make_cell(cell["index"], acc["count"] + cell["count"], digest, checksum)

    def sum_by_index(sorted_cells: Column) -> Column:
        def get_run_end(cell: Column, pos: Column) -> Column:
            return F.when(
                ~cell["index"].eqNullSafe(F.get(sorted_cells, pos + 1)["index"]),
                pos + 1,
            )

        def sum_run(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(sorted_cells, start + 2, end - start - 1),
                sorted_cells[start],
                merge_cells,
            )

        def sum_runs(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, i: sum_run(
                    F.coalesce(F.get(run_ends, i - 1), F.lit(0)), end
                ),
            )

        return let(
            F.filter(
                F.transform(sorted_cells, get_run_end), lambda end: end.isNotNull()
            ),
            sum_runs,
        )

    summed = let(F.sort_array(cells), sum_by_index)
    return F.filter(summed, lambda cell: (cell["count"] != 0) | (cell["digest"] != 0))


def _build_sketch(digests: Column, table_size: Column) -> Column:
    return _sum_cells(_digests_to_cells(digests, table_size, 1))


def _parse_fingerprint(text: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            fields[0], fields[1].cast("int"), fields[2], fields[3].cast("int")
        )

    cell_strings = F.regexp_extract_all(text, F.lit(r" (\S+)"))
    return F.transform(
        F.transform(cell_strings, lambda cell: F.split(cell, ":").cast("array<long>")),
        parse_cell,
    )


def _decode_difference(old: Column, new: Column, table_size: Column) -> Column:
    """Subtract two sketches and decode the difference. Returns null if peeling fails."""

    def negate_cell(cell: Column) -> Column:
        return _make_cell(cell["index"], -cell["count"], cell["digest"], cell["check"])

    def subtract_and_peel(old_sketch: Column) -> Column:
        def build_result(state: Column) -> Column:
            n_old = (
                F.aggregate(old_sketch["count"], F.lit(0), lambda acc, n: acc + n)
                / NUM_TABLES
            )
            similarity = F.try_divide(
                n_old - F.size(state["removed"]), n_old + F.size(state["added"])
            )
            diff = _named_struct(
                removed=F.sort_array(state["removed"]),
                added=F.sort_array(state["added"]),
                likeness=F.coalesce(similarity, F.lit(1.0)),
                cells_needed=table_size,
            )
            return F.when(F.size(state["cells"]) == 0, diff)

        return let(
            _peel(
                _sum_cells(F.concat(old_sketch, F.transform(new, negate_cell))),
                table_size,
            ),
            build_result,
        )

    return let(old, subtract_and_peel)


def _peel(cells: Column, table_size: Column) -> Column:
    """Iteratively extract digests from pure cells until none remain or the step limit is hit."""

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells, lambda c: (c["count"] == count) & (c["check"] == F.hash(c["digest"]))
        )
        return F.array_distinct(pure_cells["digest"])

    def peel_step(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            inverse_updates = [
                _digests_to_cells(digests["removed"], table_size, -1),
                _digests_to_cells(digests["added"], table_size, 1),
            ]
            return _named_struct(
                cells=_sum_cells(F.concat(state["cells"], *inverse_updates)),
                removed=F.concat(state["removed"], digests["removed"]),
                added=F.concat(state["added"], digests["added"]),
                moving=F.size(digests["removed"]) + F.size(digests["added"]) > 0,
            )

        pure_digests = _named_struct(
            removed=find_pure_digests(state["cells"], 1),
            added=find_pure_digests(state["cells"], -1),
        )
        return F.when(state["moving"], let(pure_digests, remove_digests)).otherwise(
            state
        )

    empty_array = F.array().cast("array<long>")
    initial_state = _named_struct(
        cells=cells, removed=empty_array, added=empty_array, moving=F.lit(True)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEELING_STEPS)), initial_state, peel_step
    )
