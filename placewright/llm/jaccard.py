"""Near-duplicate grouping using an exact, size-aware set similarity join on word shingles.

The join follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018).
With shingles sorted by ascending frequency, two similar sets must share two shingles in their
prefixes. Small (light) sets enumerate the shingle pairs in their prefixes and are joined on those
pairs. Large (heavy) sets have too many pairs, so they scan the posting lists of their prefix
shingles instead. The size boundary between light and heavy sets minimises the estimated cost.

Grouping only needs connectivity, so posting lists are not expanded into all pairs. The members of
a list are first compared with two centres, which resolves a group of duplicates in two comparisons
per member. Members not yet known to be connected are then compared in tiles of bounded size. When
all similar pairs are required, the same tiles compare all distinct sets in a list.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit, size, xxhash64

from placewright.frames import (
    with_sql_columns,
    join_aggregate,
    project,
    aggregate_by,
    union_by_name,
)
from placewright.functions.text import array_of, named_struct
from placewright.llm.documents import (
    KEY,
    select_keyed_texts,
    select_one_row_per_key,
    staging,
    to_utf8_bytes,
    join_document_attributes,
    with_struct_fields,
)
from placewright.llm.words import (
    WHITESPACE_BYTE_CLASSES,
    sizes_to_offsets,
    chunks,
    tokenize_words,
)
from placewright.operators.graphs import connected_components
from placewright.storage import materialise, temporary_tables

# Approximate cost of shuffling one posting list entry, measured in pairwise comparisons.
_INDEX_ENTRY_COST = 50
_TILE_SIZE = 512
_BITMAP_WORDS = 16
_CLASSES_PER_DOUBLING = 3


def _compute_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its sorted distinct ``shingles``, their count (``size``) and hash (``set_id``)."""

    @arrow_udf("array<bigint>")
    def extract_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(batches):
            words = tokenize_words(chunk, WHITESPACE_BYTE_CLASSES)
            ngrams = words.ngrams(width).view(np.int64)
            sets = []
            for start, end in pairwise(words.bounds.tolist()):
                hashes = np.sort(
                    ngrams[start : min(end, max(start + 1, end - width + 1))]
                )
                sets.append(
                    np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
                )
            yield pa.ListArray.from_arrays(
                sizes_to_offsets(map(len, sets)), np.concatenate(sets)
            )

    return with_struct_fields(
        texts,
        extract_shingles(to_utf8_bytes()),
        lambda col: {"shingles": col, "size": size(col), "set_id": xxhash64(col)},
    ).drop("text")


def _max_missing_shingles(percent: int) -> str:
    """Return SQL for the maximum number of a set's shingles that can be missing from a similar set."""
    return f"int(size * {100 - percent}L DIV 100)"


def _sample_shingles(shingled: DataFrame, percent: int) -> DataFrame:
    """Sample shingles from a fixed hash range, keeping about twice ``_max_missing_shingles`` per set."""
    hash_cutoff = -(1 << 63) + (1 << 64) * 2 * (100 - percent) // 100
    return project(
        shingled,
        *KEY,
        "set_id",
        "size",
        witnesses=f"filter(shingles, shingle -> shingle < {hash_cutoff})",
    )


def _select_candidate_sets(members: DataFrame, percent: int) -> DataFrame:
    """Return one representative document key for each distinct set that may be similar to another.

    A set cannot have a match if more than ``_max_missing_shingles`` of its sampled shingles are unique
    to it. This prunes most of a corpus at a fraction of the cost of counting all shingles.
    """
    set_shingles = members.selectExpr("set_id", "explode(witnesses) AS shingle")
    set_id_ranges = aggregate_by(
        set_shingles, ["shingle"], set_id="min(set_id)", last="max(set_id)"
    )
    unique_counts = aggregate_by(
        set_id_ranges.filter("set_id = last"), ["set_id"], n_alone="count(*)"
    )
    representative = f"min(struct({', '.join(KEY)}))"
    sets = aggregate_by(
        members.filter("size > 0"), ["set_id"], size="min(size)", example=representative
    )
    candidates = sets.join(unique_counts, "set_id", "left").filter(
        f"coalesce(n_alone, 0) <= {_max_missing_shingles(percent)}"
    )
    return candidates.select("example.*")


def _find_shared_tokens(set_shingles: DataFrame) -> DataFrame:
    """Return each set's sorted ``tokens`` for the shingles that also occur in another set.

    A token is a shingle hash prefixed with a byte holding its log-scaled frequency, so a single
    value both identifies the shingle and sorts it by ascending frequency.
    """
    shared_counts = aggregate_by(set_shingles, ["shingle"], n="count(*)").filter(
        "n > 1"
    )
    frequencies = project(
        shared_counts, "shingle", frequency=f"bigint({_CLASSES_PER_DOUBLING} * log2(n))"
    )
    token = "shiftleft(frequency, 56) | shiftrightunsigned(shingle, 8)"
    return aggregate_by(
        join_aggregate(set_shingles, frequencies, ["shingle"]),
        ["set_id"],
        tokens=f"sort_array(collect_list({token}))",
    )


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Build each set's ``prefix`` of shared tokens, skipping the ``n_alone`` shingles unique to it.

    ``rarity`` is lowest for the original from which near duplicates were derived. ``bitmap`` is an
    XOR signature of the set, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """

    def sum_over_tokens(tokens: str, value: str) -> str:
        return f"aggregate({tokens}, 0D, (total, token) -> total + {value})"

    set_shingles = sets.selectExpr("set_id", "explode(shingles) AS shingle")
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    word_index = f"pmod(shiftright(shingle, 6), {_BITMAP_WORDS})"
    bitmap = array_of(
        f"bit_xor(IF({word_index} = {i}, {bit_mask}, 0))" for i in range(_BITMAP_WORDS)
    )
    signatures = aggregate_by(set_shingles, ["set_id"], size="count(*)", bitmap=bitmap)
    with_tokens = with_sql_columns(
        signatures.join(_find_shared_tokens(set_shingles), "set_id"),
        n_alone="int(size) - size(tokens)",
    )
    prefixes = with_sql_columns(
        with_tokens.filter(
            f"n_alone <= {_max_missing_shingles(percent)} AND size(tokens) >= 2"
        ),
        prefix=f"slice(tokens, 1, {_max_missing_shingles(percent)} + 2 - n_alone)",
    )
    frequency = f"power(2, shiftright(token, 56) / {_CLASSES_PER_DOUBLING})"
    return project(
        prefixes,
        "* EXCEPT (tokens)",
        rarity=f"(n_alone + {sum_over_tokens('tokens', f'1 / {frequency}')}) / size",
        list_length=f"{sum_over_tokens('prefix', frequency)} / size(prefix)",
    )


def _choose_size_boundary(prefixes: DataFrame, n_sets: int) -> int:
    """Choose the size boundary that maximises the saving from enumerating pairs instead of scanning lists.

    A pair's posting list is as long as those of its shingles among duplicates, and far shorter among
    unrelated sets. The estimate uses the geometric mean. Sizes are evaluated in steps of about 10%.
    """
    scan_cost = f"size(prefix) * ({_INDEX_ENTRY_COST} + list_length)"
    pair_list_length = f"list_length * sqrt(list_length / {max(n_sets, 1)})"
    enumeration_cost = f"size(prefix) / 2 * (size(prefix) - 1) * ({_INDEX_ENTRY_COST} + {pair_list_length})"
    bucketed = with_sql_columns(prefixes, step="ceil(10 * ln(size))")
    bucket_stats = aggregate_by(
        bucketed,
        ["step"],
        size="max(size)",
        saving=f"sum({scan_cost} - {enumeration_cost})",
    )
    buckets = sorted(bucket_stats.collect())
    cumulative_savings = accumulate((bucket.saving for bucket in buckets), initial=0)
    return max(zip(cumulative_savings, [0, *(bucket.size for bucket in buckets)]))[1]


def _build_posting_lists(prefixes: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Build posting list entries, keyed by shingle pair (light sets only) and by single shingle.

    Light sets appear in single-shingle lists only to be matched by the heavy sets that ``scan`` them.
    ``reach`` is an upper bound on the overlap with any set whose first shared list is this one.
    """
    prefix_tokens = prefixes.selectExpr("*", "posexplode(prefix) AS (at, token)")
    light_tokens = prefix_tokens.filter(f"size <= {boundary}")
    pair_entries = with_sql_columns(
        light_tokens.selectExpr("*", "explode(slice(prefix, 1, at)) AS rarer"),
        list="xxhash64(rarer, token)",
        reach="size - n_alone - at + 1",
        scan="true",
    )
    shingle_entries = with_sql_columns(
        prefix_tokens.filter(
            f"100 * size > {percent * boundary} AND n_alone + at <= {_max_missing_shingles(percent)}"
        ),
        list="token",
        reach="size - n_alone - at",
        scan=f"size > {boundary}",
    )
    return union_by_name([pair_entries, shingle_entries]).drop("prefix", "bitmap")


def _meets_threshold(overlap: str, size_sum: str, percent: int) -> str:
    """Return a SQL predicate for the Jaccard threshold, given two sets' overlap and the sum of their sizes."""
    return f"{100 + percent}L * {overlap} >= {percent}L * ({size_sum})"


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Add the exact ``overlap`` of ``source`` and ``target``, and keep the pairs that meet the threshold."""
    pairs = candidates.distinct()
    for side in ("target", "source"):
        pairs = pairs.join(
            sets.selectExpr(f"set_id AS {side}", f"shingles AS of_{side}"), side
        )
    with_overlap = with_sql_columns(
        pairs, overlap="size(array_intersect(of_source, of_target))"
    )
    similar_pairs = with_overlap.filter(
        _meets_threshold("overlap", "size(of_source) + size(of_target)", percent)
    )
    return similar_pairs.select(*candidates.columns, "overlap")


def _pair_with_centres(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each member of a posting list with two centres chosen from the sets that scan it.

    The first centre has the lowest ``rarity``. It may be an excerpt that matches no other member, so
    the second is sampled by hash and falls in a group with probability equal to that group's share
    of the list.
    """
    entry_struct = "struct(rarity, set_id, size, reach)"
    centres = aggregate_by(
        entries.filter("scan"),
        ["list"],
        typical=f"min({entry_struct})",
        drawn=f"min_by({entry_struct}, set_id)",
    )
    with_centres = with_sql_columns(
        join_aggregate(entries, centres, ["list"]),
        centre="explode(array(typical, drawn))",
    )
    can_match = _meets_threshold(
        "least(reach, centre.reach)", "size + centre.size", percent
    )
    candidates = with_centres.filter(f"set_id != centre.set_id AND {can_match}")
    return project(
        candidates, source="set_id", target="centre.set_id", rarity="centre.rarity"
    )


def _find_unresolved_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Return the entries that may still have a match in a posting list with more than one ``label``.

    ``stray`` marks minority entries, whose label is not the most common in their list. Every
    unresolved pair includes at least one such entry.
    """
    label_stats = aggregate_by(
        entries, ["list", "label"], n="count(*)", size="min(size)", reach="max(reach)"
    )
    list_stats = aggregate_by(
        label_stats,
        ["list"],
        commonest="max(struct(n, label)).label",
        n_members="sum(n)",
        n_strays="sum(n) - max(n)",
        least_size="min(size)",
        most_reach="max(reach)",
    )
    can_match = _meets_threshold(
        "least(reach, most_reach)", "size + least_size", percent
    )
    unresolved = join_aggregate(
        entries, list_stats.filter("n_strays > 0"), ["list"]
    ).filter(can_match)
    return project(
        unresolved,
        "list",
        "set_id",
        "label",
        "size",
        "reach",
        "scan",
        stray="label != commonest",
        tile_rows=f"ceil(n_strays / {_TILE_SIZE})",
        tile_columns=f"ceil(n_members / {_TILE_SIZE})",
    )


def _pair_with_minority_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each minority entry with the members of its list that pass the ``reach`` and ``bitmap`` filters."""
    entry_struct = "struct(set_id, label, size, reach, scan, bitmap)"
    minority_entries = entries.filter("stray").selectExpr(
        "list",
        "pmod(set_id, tile_rows) AS y",
        "explode(sequence(0, tile_columns - 1)) AS x",
        f"{entry_struct} AS a",
    )
    all_entries = entries.selectExpr(
        "list",
        "explode(sequence(0, tile_rows - 1)) AS y",
        "pmod(set_id, tile_columns) AS x",
        f"{entry_struct} AS b",
    )
    hamming_distance = " + ".join(
        f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(_BITMAP_WORDS)
    )
    candidates = (
        minority_entries.join(all_entries, ["list", "y", "x"])
        .filter("a.label != b.label AND (a.scan OR b.scan)")
        .filter(_meets_threshold("least(a.reach, b.reach)", "a.size + b.size", percent))
        .filter(
            _meets_threshold(
                f"((a.size + b.size - ({hamming_distance})) DIV 2)",
                "a.size + b.size",
                percent,
            )
        )
    )
    return project(
        candidates,
        source="greatest(a.set_id, b.set_id)",
        target="least(a.set_id, b.set_id)",
    )


class _PrefixIndex(NamedTuple):
    """The document-to-set mapping, plus the shingles and prefixes of the candidate sets."""

    members: DataFrame
    sets: DataFrame
    prefixes: DataFrame
    boundary: int
    percent: int


def _build_index(
    docs: DataFrame, width: int, percent: int, boundary: int | None
) -> _PrefixIndex:
    if width < 1 or not 50 < percent <= 100:
        raise ValueError("width must be positive, and percent above 50 and at most 100")
    texts = select_keyed_texts(docs)
    with temporary_tables(docs.sparkSession) as persist:
        sampled = materialise(
            _sample_shingles(_compute_shingles(texts, width), percent)
        )
        members = persist(sampled.drop("witnesses"))
        candidate_texts = select_one_row_per_key(
            texts, persist(_select_candidate_sets(sampled, percent))
        )
    sets = materialise(
        _compute_shingles(candidate_texts, width).select("set_id", "shingles")
    )
    prefixes = materialise(_build_prefixes(sets, percent))
    if boundary is None:
        boundary = _choose_size_boundary(prefixes, sets.count())
    return _PrefixIndex(members, sets, prefixes, boundary, percent)


def _find_cross_label_links(
    index: _PrefixIndex, labelled_prefixes: DataFrame
) -> DataFrame:
    """Return all pairs of similar sets whose prefixes have different ``label`` values."""
    unresolved = _find_unresolved_entries(
        _build_posting_lists(labelled_prefixes, index.boundary, index.percent),
        index.percent,
    )
    unresolved = materialise(
        unresolved.join(index.prefixes.select("set_id", "bitmap"), "set_id")
    )
    return _verify_candidates(
        _pair_with_minority_entries(unresolved, index.percent),
        index.sets,
        index.percent,
    )


def _find_spanning_links(index: _PrefixIndex) -> DataFrame:
    """Return enough similar pairs to preserve the connected components of the similarity graph."""
    centre_links = _pair_with_centres(
        _build_posting_lists(index.prefixes, index.boundary, index.percent),
        index.percent,
    )
    centre_links = materialise(
        _verify_candidates(centre_links, index.sets, index.percent).drop("overlap")
    )

    # Label each set with its lowest-rarity linked centre. A centre counts as linked to itself.
    endpoints = with_sql_columns(centre_links, set_id="explode(array(source, target))")
    labels = aggregate_by(
        endpoints, ["set_id"], label="min(struct(rarity, target)).target"
    )
    labelled_prefixes = with_sql_columns(
        index.prefixes.join(labels, "set_id", "left"), label="coalesce(label, set_id)"
    )
    cross_label_links = materialise(
        _find_cross_label_links(index, labelled_prefixes).drop("overlap")
    )
    return union_by_name([centre_links.drop("rarity"), cross_label_links])


def _compute_groups(
    docs: DataFrame, width: int, percent: int, boundary: int | None
) -> DataFrame:
    """Return the set ``size``, ``component_id`` and group representative flag (``leads``) for each ``KEY``."""
    with staging(docs.sparkSession) as persist:
        index = _build_index(docs, width, percent, boundary)
        components = connected_components(_find_spanning_links(index), [])

        doc_components = project(
            index.members.join(components, expr("set_id = vertex"), "left"),
            *KEY,
            "size",
            component="coalesce(component, set_id)",
            rank=f"struct(doc_id IS NULL AS nameless, {', '.join(KEY)})",
        ).distinct()
        representatives = aggregate_by(
            doc_components, ["component"], leader="min(rank)"
        )
        groups = with_sql_columns(
            join_aggregate(doc_components, representatives, ["component"]),
            leader="IF(size > 0, leader, rank)",
        )
        return persist(
            project(
                groups,
                *KEY,
                "size",
                component_id="leader.doc_id",
                leads="leader = rank",
            )
        )


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Each text becomes a set of distinct
    shingles of ``width`` words, or a single shingle if it has fewer words. Two documents are linked if
    their Jaccard similarity is at least ``percent`` / 100. Shingles and identical sets are identified
    by 64-bit hashes, so the result is exact barring hash collisions. ``boundary`` overrides the
    maximum size of a light set and only affects performance.

    Null or blank texts have no shingles and are never linked. Texts are never truncated. Duplicate
    rows get the same result, and different texts with the same id are separate documents. Rows with
    a null id are linked as usual, and ``component_id`` is null only if every id in the component is
    null. Empty input produces empty output. The added columns overwrite input columns with the same
    names.
    """
    return join_document_attributes(
        docs,
        _compute_groups(docs, width, percent, boundary),
        lambda group: {
            "n_shingles": group["size"].cast("long"),
            "component_id": group.component_id,
        },
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``group_near_duplicates``.

    Ties are broken by content, and null ids sort last. Each document with no words forms its own group.
    """
    return select_one_row_per_key(
        docs, _compute_groups(docs, width, percent, None).filter("leads")
    )


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity join: documents with their set ids, and the pairs of similar sets."""

    members: DataFrame
    pairs: DataFrame


def link_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> SimilarityJoinResult:
    """Return all links as defined by ``group_near_duplicates``, collapsing identical shingle sets into one.

    ``members`` is ``docs`` with ``n_shingles``, ``set_id`` and ``n_links``, the number of other
    documents each one is linked to. ``pairs`` has one row per linked pair of distinct sets: their
    ``source`` and ``target`` set ids, the smallest document id in each as ``source_id`` and
    ``target_id``, and their ``overlap`` and ``similarity``. Exact duplicates add no pairs, but the
    output is quadratic in the number of distinct, mutually similar texts, so prefer
    ``group_near_duplicates`` if only groups are needed.

    Null or blank texts have a null ``set_id`` and no links. Texts are never truncated. Rows with the
    same id and text count as one document, with null treated as an ordinary id. Empty input produces
    two empty DataFrames. The added columns overwrite input columns with the same names.
    """
    with staging(docs.sparkSession) as persist:
        index = _build_index(docs, width, percent, boundary)
        members = index.members.filter("size > 0").distinct()
        set_stats = materialise(
            aggregate_by(
                members, ["set_id"], n="count(*)", size="min(size)", id="min(doc_id)"
            )
        )
        links = _find_cross_label_links(
            index, with_sql_columns(index.prefixes, label="set_id")
        )
        for side in ("source", "target"):
            links = links.join(
                set_stats.selectExpr(
                    f"set_id AS {side}", f"struct(n, size, id) AS of_{side}"
                ),
                side,
            )
        links = persist(links)

        endpoints = array_of(
            [
                named_struct(set_id="source", n="of_target.n"),
                named_struct(set_id="target", n="of_source.n"),
            ]
        )
        partial_counts = union_by_name(
            [set_stats.select("set_id", "n"), links.selectExpr(f"inline({endpoints})")]
        )
        link_counts = persist(
            join_aggregate(
                members,
                aggregate_by(partial_counts, ["set_id"], n="sum(n) - 1"),
                ["set_id"],
            )
        )

    def build_columns(attributes: Column) -> dict[str, Column]:
        n_shingles, n_links = (
            coalesce(attributes[name], lit(0)).cast("long") for name in ("size", "n")
        )
        return {
            "n_shingles": n_shingles,
            "set_id": attributes.set_id,
            "n_links": n_links,
        }

    pairs = project(
        links,
        "source",
        "target",
        "overlap",
        source_id="of_source.id",
        target_id="of_target.id",
        similarity="overlap / (bigint(of_source.size) + of_target.size - overlap)",
    )
    return SimilarityJoinResult(
        join_document_attributes(docs, link_counts, build_columns), pairs
    )
