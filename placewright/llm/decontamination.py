"""Benchmark contamination detection, including questions whose numbers, names or units were changed.

Documents and questions are normalised to templates, in which such words are typed placeholders.
Sliding windows of the templates are joined by hash, and matches at the same offset align a question
with a passage. Non-verbatim windows count only if the placeholder bindings are consistent: each value
in the question must always map to the same value, and distinct names must stay distinct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, coalesce, explode, lit

from placewright.frames import with_sql_columns, project, aggregate_by
from placewright.functions.text import case_when, quote, quote_all, named_struct
from placewright.llm.documents import (
    KEY,
    select_keyed_texts,
    staging,
    join_document_attributes,
)
from placewright.storage import materialise

_NUMBER, _NAME, _UNIT = 1, 2, 3
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,:/]\p{N}++)*+|[\p{Sc}%°]"
_CAPITALISED_PATTERN = r"^[\p{Lu}\p{Lt}]\p{M}*\p{Ll}"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen
""".split()

# Units of measure, time and currency. Those pluralised with "s" are listed first.
_COUNTABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound lb milliliter millilitre liter litre cup pint quart gallon
    second sec minute min hour hr day week month year cent dollar euro rupee peso degree watt volt joule
""".split()
UNITS = [
    *_COUNTABLE_UNITS,
    *(f"{unit}s" for unit in _COUNTABLE_UNITS),
    *"mm cm m km inch inches foot feet ft mg g kg oz ml l mph kph kw kwh".split(),
    *"yen yuan percent $ € £ ¥ ₹ % °".split(),
]

# English words that are capitalised at the start of a sentence and must not be treated as names.
SENTENCE_OPENERS = """
    a after all also an and as at because before both but by calculate can compute determine did do does
    during each every explain find for from given he her his how however if in is it its later let next no
    now of on she since so solve some suppose that the their then there these they this those to today we
    what when where which while who why will with write yesterday you your
""".split()

# A window with fewer non-placeholder words would match any list of names or numbers, so it must match verbatim.
_MIN_PLAIN_WORDS = 3


def _is_placeholder(symbol: str) -> str:
    return f"({symbol} >= {_NUMBER} AND {symbol} <= {_UNIT})"


def _build_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its lower-cased ``words`` and a ``template`` of placeholders and word hashes."""
    is_name = f"raw != word AND raw RLIKE {quote(_CAPITALISED_PATTERN)} AND word NOT IN ({quote_all(SENTENCE_OPENERS)})"
    symbol = case_when(
        (f"word >= '0' AND word < ':' OR word IN ({quote_all(NUMBER_WORDS)})", _NUMBER),
        (f"word IN ({quote_all(UNITS)})", _UNIT),
        (is_name, _NAME),
        otherwise="xxhash64(word)",
    )
    tokenized = project(
        df,
        "* EXCEPT (text)",
        spelled=f"regexp_extract_all(text, {quote(_TOKEN_PATTERN)}, 0)",
    )
    lowercased = with_sql_columns(
        tokenized, words="transform(spelled, raw -> lower(raw))"
    )
    return project(
        lowercased,
        "* EXCEPT (spelled)",
        template=f"zip_with(spelled, words, (raw, word) -> {symbol})",
    )


def _window_hash(width: int) -> str:
    symbols, words = (
        [f"{column}[start + {i}]" for i in range(width)]
        for column in ("template", "words")
    )
    n_plain_words = (
        f"{width} - {' - '.join(f'int{_is_placeholder(symbol)}' for symbol in symbols)}"
    )
    template_hash, verbatim_hash = (
        f"xxhash64({', '.join(parts)})" for parts in (symbols, words)
    )
    return (
        f"IF({n_plain_words} >= {_MIN_PLAIN_WORDS}, {template_hash}, {verbatim_hash})"
    )


def _explode_windows(templates: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per window, with its ``start`` and ``window`` hash. Each ``width`` must be in ``widths``."""
    starts = "explode(IF(size(words) >= width, sequence(0, size(words) - width), NULL)) AS start"
    window_hash = case_when(
        *((f"width = {width}", _window_hash(width)) for width in widths), otherwise=0
    )
    return with_sql_columns(templates.selectExpr("*", starts), window=window_hash)


def _prepare_questions(benchmark: DataFrame, width: int, min_words: int) -> DataFrame:
    """Build templates for each item as written and lower-cased, since names are undetectable in single-case text."""
    case_variants = project(
        benchmark,
        "item_id",
        item_hash="xxhash64(text)",
        text="explode(array(text, lower(text)))",
    )
    templates = _build_templates(case_variants.distinct()).filter(
        f"array_size(words) >= {min_words}"
    )
    return with_sql_columns(templates, width=f"least(size(words), {width})")


def _align_matches(doc_windows: DataFrame, question_windows: DataFrame) -> DataFrame:
    """Join windows by hash and collect the ``aligned`` word pairs per document, question and offset."""
    word_pair = named_struct(
        position="item_start + at",
        kind="kind",
        asked="asked[at]",
        found="found[at]",
        verbatim="asked = found",
    )
    matches = project(
        doc_windows, *KEY, "window", "start", found="slice(words, start + 1, width)"
    ).join(question_windows, "window")
    return aggregate_by(
        with_sql_columns(matches, shift="start - item_start"),
        [*KEY, "item_id", "item_hash", "item_words", "shift"],
        aligned=f"array_distinct(flatten(collect_set(transform(kinds, (kind, at) -> {word_pair}))))",
    )


def _verify_alignments(alignments: DataFrame, max_conflicts: float) -> DataFrame:
    """Check binding consistency, and add the matched question ``positions`` and whether a value ``changed``."""

    def count_conflicts(bindings: str, field: str) -> str:
        return f"size({bindings}) - size(array_distinct({bindings}.{field}))"

    placeholders = f"filter(aligned, word -> {_is_placeholder('word.kind')})"
    binding = "struct(slot.kind AS kind, slot.asked AS asked, slot.found AS found)"
    with_bindings = with_sql_columns(
        alignments,
        bindings=f"array_distinct(transform({placeholders}, slot -> {binding}))",
    )
    name_bindings = f"filter(bindings, slot -> slot.kind = {_NAME})"
    n_conflicts = f"{count_conflicts('bindings', 'asked')} + {count_conflicts(name_bindings, 'found')}"
    return with_sql_columns(
        with_sql_columns(
            with_bindings,
            consistent=f"{n_conflicts} <= {max_conflicts} * size(bindings)",
        ),
        positions="filter(aligned, word -> consistent OR word.verbatim).position",
        changed="consistent AND exists(bindings, slot -> slot.asked != slot.found)",
    )


def _contamination_columns(contamination: Column) -> dict[str, Column]:
    return {
        "contaminated": contamination.isNotNull(),
        "item_ids": coalesce(contamination.item_ids, array()),
        "matched_words": coalesce(contamination.matched_words, lit(0)),
        "reparameterised": coalesce(contamination.reparameterised, lit(False)),
    }


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_matched: int = 13,
    min_item_words: int = 4,
    max_conflicts: float = 0.1,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Adds ``contaminated``, the sorted ``item_ids`` that matched, the maximum ``matched_words`` among
    them, and whether any of them was ``reparameterised``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item matches if verbatim or consistent
    windows of ``width`` words cover at least ``min_matched`` of its words, or 80% of a shorter item.
    An item shorter than ``width`` is treated as a single window. ``max_conflicts`` is the fraction of
    an alignment's bindings allowed to conflict, since two values in a long question can be equal by
    chance. Punctuation and whitespace are ignored. The benchmark windows are broadcast if their
    estimated size is at most ``broadcast_bytes``, so only matches are shuffled. Larger benchmarks fall
    back to a shuffle join with the same result.

    Null or empty texts are never flagged, and items with fewer than ``min_item_words`` words are
    ignored. Texts are never truncated. Each row is evaluated on its own text, even if its id is null
    or duplicated. Duplicate items count once. An item with a null id flags documents but is omitted
    from ``item_ids``. An empty benchmark flags nothing, and empty input produces empty output. The
    added columns overwrite input columns with the same names.
    """
    with staging(docs.sparkSession) as persist:
        questions = materialise(_prepare_questions(benchmark, width, min_item_words))
        item_bytes = "width * (24L * size(words) + octet_length(array_join(words, '')))"
        widths, total_bytes = aggregate_by(
            questions, [], widths="collect_set(width)", size=f"sum({item_bytes})"
        ).first()
        widths = sorted(widths) or [width]
        question_windows = project(
            _explode_windows(questions, widths),
            "window",
            "item_id",
            "item_hash",
            item_words="size(words)",
            item_start="start",
            kinds="slice(template, start + 1, width)",
            asked="slice(words, start + 1, width)",
        )
        templates = _build_templates(select_keyed_texts(docs)).withColumn(
            "width", explode(lit(widths))
        )
        can_broadcast = (total_bytes or 0) <= broadcast_bytes
        alignments = _align_matches(
            _explode_windows(templates, widths),
            broadcast(question_windows) if can_broadcast else question_windows,
        )

        item_matches = aggregate_by(
            _verify_alignments(alignments, max_conflicts),
            [*KEY, "item_id", "item_hash", "item_words"],
            matched="size(array_distinct(flatten(collect_set(positions))))",
            changed="any(changed)",
        )
        contamination = aggregate_by(
            item_matches.filter(
                f"matched >= {min_matched} OR 5 * matched >= 4 * item_words"
            ),
            KEY,
            item_ids="sort_array(collect_set(item_id))",
            matched_words="max(matched)",
            reparameterised="any(changed)",
        )
        return join_document_attributes(
            docs, persist(contamination), _contamination_columns
        )
