"""Detects benchmark items in documents, even with changed numbers, names and units. Uses only Spark built-ins.

Documents and items are normalised to templates: those values become typed placeholders (slots) and
everything else is lowercased. Sliding windows over the templates are joined by hash. Each candidate
alignment is then verified against the tokens: its slot values must repeat in the same pattern as the item's.

Each text has one template with a slot per token and one with a slot per run of same-type tokens, which
lets a value change length. Alignments at nearby shifts are merged. An item with too few literal
words around its values is also matched verbatim on its lowercased tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.columns import coalesce_zero, collect_sorted_set
from topicloom.llm.corpus import KEY_COLUMNS, Corpus, let, materialise, text_or_empty
from topicloom.operators.layout import Lookup, semi_join
from topicloom.sources.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Template forms.
_FORMS = _BY_TOKEN, _BY_RUN, _VERBATIM = range(3)

#: Matches a sequence of letters, a number including its separators, or a unit symbol.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9](?:[0-9.,:/]*[0-9])?|[$€£¥%°]"

#: English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

#: Units of length, mass, volume, time, currency and proportion. Those in the first list also match with a plural "s".
COUNTED_UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound lb milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()
PLAIN_UNITS = "mm cm km inch inches foot feet ft mg kg oz ml mph kph yen percent $ € £ ¥ % °".split()

#: Common English sentence starters, which are not treated as names even when capitalised.
SENTENCE_STARTERS = """
    after all an and are as at before but by calculate can compute did do does each every find for from given he her
    his how if in is it its let of on she so suppose that the their then there these they this to was we what when
    where which while who why with you
""".split()


@dataclass(frozen=True)
class MatchRules:
    window: int = 8
    #: Windows with fewer non-slot tokens would match any table of names and numbers, so they are matched verbatim.
    min_literals: int = 3
    #: Minimum number of item tokens an alignment must cover, capped at the number covered by the item's windows.
    min_tokens: int = 13
    #: Maximum number of tokens inserted or deleted between two partial matches for them to be merged.
    max_drift: int = 8
    #: Minimum fraction of an alignment's slots that must follow the item's pattern of new and repeated values.
    min_consistency: float = 0.9


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Annotate every row of ``docs`` with the ``benchmark`` items (``item_id``, ``text``) it contains.

    Adds ``contaminated``, the sorted ``item_ids``, ``matched_tokens`` for the longest match, and
    ``reparameterised``, which is true if a match's values differ from its item's. Existing columns with
    these names are replaced. Copies are detected regardless of case, punctuation and whitespace. Items
    shorter than a window must match in full. For longer items, segments on either side of an insertion or
    deletion are combined, provided each fills a window. Items or segments that consist almost entirely
    of numbers, names and units, or have only one or two tokens, match only with their original values.

    Null or token-free texts never match, on either side. An item with a null ID flags the document but is
    omitted from ``item_ids``. Document IDs may be null or duplicated, and duplicate rows get the same result.
    """
    corpus = Corpus(docs)

    def aggregate_matches() -> DataFrame:
        matches = _find_verified_matches(
            corpus.rows.select(*KEY_COLUMNS, "text"), benchmark, rules
        )
        return matches.groupBy(*KEY_COLUMNS).agg(
            collect_sorted_set("item_id").alias("item_ids"),
            F.max(F.size("covered")).alias("matched"),
            F.bool_or("changed").alias("changed"),
        )

    doc_matches = Lookup.of(materialise(corpus.spark, aggregate_matches))
    return corpus.restore(
        corpus.rows.join(doc_matches.side, KEY_COLUMNS, "left"),
        contaminated=F.col("matched").isNotNull(),
        item_ids=F.coalesce(
            "item_ids", F.array().cast(doc_matches.rows.schema["item_ids"].dataType)
        ),
        matched_tokens=coalesce_zero("matched").cast("bigint"),
        reparameterised=F.coalesce("changed", F.lit(False)),
    )


def extract_tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def canonical(token: Column) -> Column:
    """Return the placeholder for a number, unit or name, and the lowercased token otherwise."""
    units = [*COUNTED_UNITS, *(f"{unit}s" for unit in COUNTED_UNITS), *PLAIN_UNITS]

    def classify_token(lowered: Column) -> Column:
        is_name = (
            (token != lowered)
            & (token != F.upper(token))
            & ~lowered.isin(SENTENCE_STARTERS)
        )
        return (
            F.when((token < ":") & (token >= "0") | lowered.isin(NUMBER_WORDS), NUMBER)
            .when(lowered.isin(units), UNIT)
            .when(is_name, NAME)
            .otherwise(lowered)
        )

    return let(F.lower(token), classify_token)


def _is_slot(symbol: Column) -> Column:
    return symbol.isin(NUMBER, NAME, UNIT)


def _continues_run(symbols: Column, pos: Column) -> Column:
    return _is_slot(symbols[pos]) & symbols[pos].eqNullSafe(F.get(symbols, pos - 1))


def _merge_slot_runs(tokens: Column, symbols: Column) -> Column:
    """Merge the tokens in each run of same-type slots into one space-separated token."""

    def concat_runs(starts: Column) -> Column:
        def concat_run(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(starts, index + 1), F.size(tokens))
            return F.concat_ws(
                " ", F.transform(F.sequence(start, end - 1), lambda pos: tokens[pos])
            )

        return F.transform(starts, concat_run)

    positions = F.transform(symbols, lambda _, pos: pos)
    return let(
        F.filter(positions, lambda pos: ~_continues_run(symbols, pos)), concat_runs
    )


def _build_templates(
    text: Column, forms: Sequence[int] = _FORMS, with_values: bool = True
) -> Column:
    """Build one template per ``form``, holding the text's ``symbols`` and optionally their original ``values``."""

    def build_template(form: int, tokens: Column, symbols: Column) -> Column:
        form_symbols, values = symbols, tokens
        if form == _BY_RUN:
            form_symbols = F.filter(
                symbols, lambda _, pos: ~_continues_run(symbols, pos)
            )
            values = _merge_slot_runs(tokens, symbols)
        elif form == _VERBATIM:
            form_symbols = F.transform(tokens, lambda token: F.lower(token))
        fields = [F.lit(form).alias("form"), form_symbols.alias("symbols")]
        return (
            F.struct(*fields, values.alias("values"))
            if with_values
            else F.struct(*fields)
        )

    def build_from_tokens(tokens: Column) -> Column:
        symbols = F.transform(tokens, canonical)
        return let(
            symbols,
            lambda symbols: F.array(
                *(build_template(form, tokens, symbols) for form in forms)
            ),
        )

    return let(extract_tokens(text), build_from_tokens)


def _explode_windows(templates: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``symbols`` into one row per sliding window, adding ``start``, ``width`` and the ``window`` hash."""
    exploded = templates.select(
        "*", F.posexplode_outer("symbols").alias("start", "_symbol")
    )

    def hash_window(width: int) -> Column:
        # xxhash64 skips nulls, so a window that runs past the end differs from any full window of that width.
        symbols = [F.get("symbols", F.col("start") + offset) for offset in range(width)]
        return F.struct(
            F.lit(width).alias("width"),
            F.xxhash64("form", F.lit(width), *symbols).alias("window"),
        )

    return exploded.select("*", F.inline(F.array(*map(hash_window, widths)))).drop(
        "_symbol"
    )


def _items(benchmark: DataFrame) -> DataFrame:
    """Build templates, keyed by ``item``, from each item's original text and its lowercase (no name slots) variant."""
    text = text_or_empty(F.col("text").cast("string"))
    case_variants = benchmark.select(
        "item_id", F.explode(F.array(text, F.lower(text))).alias("text")
    ).distinct()
    text_hash = F.xxhash64("text").alias("spelling")
    templates = case_variants.select(
        "item_id", text_hash, F.inline_outer(_build_templates(F.col("text")))
    )
    return materialize(templates.withColumn("item", F.monotonically_increasing_id()))


def _covered_positions(starts: Column, width: Column) -> Column:
    """Return the distinct positions covered by the windows, in ascending order."""
    return F.array_distinct(
        F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + width - 1))
        )
    )


def _find_alignments(docs: DataFrame, items: DataFrame, rules: MatchRules) -> DataFrame:
    """Find alignments with enough matching windows. ``covered`` pairs item (``place``) and document (``at``) positions."""
    item_width = F.least(F.size("symbols"), F.lit(rules.window))
    literals = F.filter(
        F.slice("symbols", F.col("start") + 1, F.col("width")),
        lambda symbol: ~_is_slot(symbol),
    )
    is_full_window = (F.col("width") == item_width) & (
        F.col("start") + F.col("width") <= F.size("symbols")
    )
    windows = _explode_windows(items, range(1, rules.window + 1)).filter(is_full_window)
    has_min_literals = F.size(literals) >= rules.min_literals
    form = F.col("form")
    low_literal_windows = windows.filter((form == _BY_TOKEN) & ~has_min_literals)
    verbatim_windows = semi_join(
        windows.filter(form == _VERBATIM), low_literal_windows, "spelling"
    )
    usable_windows = windows.filter((form != _VERBATIM) & has_min_literals).unionByName(
        verbatim_windows
    )
    usable_windows = materialize(
        usable_windows.select("window", "item", "form", "start", "width")
    )
    form_width_pairs = [
        (_BY_TOKEN, rules.window),
        *usable_windows.select("form", "width").distinct().collect(),
    ]
    forms, widths = (sorted(set(values)) for values in zip(*form_width_pairs))

    max_coverage = F.size(
        _covered_positions(collect_sorted_set("start"), F.col("width"))
    )
    thresholds = usable_windows.groupBy("item", "width").agg(
        F.least(max_coverage, F.lit(rules.min_tokens)).alias("needed")
    )
    window_index = Lookup.of(
        usable_windows.select(
            "window", "item", "form", F.col("start").alias("item_start")
        ).join(thresholds, "item")
    )

    templates = docs.select(
        *KEY_COLUMNS,
        F.inline_outer(_build_templates(F.col("text"), forms, with_values=False)),
    )
    hits = (
        _explode_windows(templates, widths)
        .select(*KEY_COLUMNS, "start", "window")
        .join(window_index.side, "window")
    )
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    segments = hits.groupBy(*KEY_COLUMNS, "item", "form", "width", "needed", shift).agg(
        collect_sorted_set("item_start").alias("starts")
    )
    merged = _merge_adjacent_alignments(
        segments.withColumn(
            "places", _covered_positions(F.col("starts"), F.col("width"))
        ),
        rules,
    )
    # Count each document token once, even if it aligns with several positions in a repetitive item.
    return merged.filter(F.size(F.array_distinct("covered.at")) >= F.col("needed"))


def _merge_adjacent_alignments(segments: DataFrame, rules: MatchRules) -> DataFrame:
    """Compute ``covered`` for each shift and each chain of nearby shifts, preferring longer segments on overlap."""
    shift = F.col("shift")
    shift_window = Window.partitionBy(*KEY_COLUMNS, "item").orderBy("shift")
    with_gap_flags = segments.withColumn(
        "is_far", shift - F.lag("shift").over(shift_window) > rules.max_drift
    )
    with_chain_ids = with_gap_flags.withColumn(
        "chain", F.count_if("is_far").over(shift_window)
    )

    def align_position(pos: Column) -> Column:
        return F.struct(
            pos.alias("place"),
            (-F.size("places")).alias("rank"),
            (pos + shift).alias("at"),
        )

    def deduplicate_positions(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda entry, index: ~entry["place"].eqNullSafe(
                F.get(ranked, index - 1)["place"]
            ),
        )

    chains = with_chain_ids.groupBy(
        *KEY_COLUMNS, "item", "form", "needed", "chain"
    ).agg(F.collect_list(F.transform("places", align_position)).alias("parts"))
    merged_coverage = let(F.sort_array(F.flatten("parts")), deduplicate_positions)
    return chains.withColumn(
        "covered", F.explode(F.array_union("parts", F.array(merged_coverage)))
    ).drop("parts")


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the alignments whose templates match exactly and whose slot values are consistent."""
    items = _items(benchmark)
    alignment = F.struct("item", "form", "covered")
    candidates = Lookup.of(
        _find_alignments(docs, items, rules)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list(alignment).alias("all"))
    )

    def select_covered(column_name: str) -> Column:
        return F.transform("covered", lambda entry: F.get(column_name, entry["place"]))

    def add_excerpts(templates: Column) -> Column:
        def add_excerpt(candidate: Column) -> Column:
            def extract_excerpt(field: str) -> Column:
                return F.transform(
                    candidate["covered"],
                    lambda entry: F.get(
                        templates[candidate["form"]][field], entry["at"]
                    ),
                )

            return candidate.withField("quote", extract_excerpt("values")).withField(
                "template", extract_excerpt("symbols")
            )

        return F.transform("all", add_excerpt)

    excerpts = docs.join(candidates.side, KEY_COLUMNS).select(
        *KEY_COLUMNS, F.inline(let(_build_templates(F.col("text")), add_excerpts))
    )
    item_values = _extract_slot_values(
        select_covered("values"), select_covered("symbols")
    )
    doc_values = _extract_slot_values(F.col("quote"), select_covered("symbols"))
    candidate_pairs = excerpts.join(Lookup.of(items).side, "item").select(
        *KEY_COLUMNS,
        "item_id",
        "covered",
        (F.col("template") == select_covered("symbols")).alias("same_template"),
        F.array_compact(
            let(
                item_values,
                lambda item_values: let(
                    doc_values,
                    lambda doc_values: _trim_boundary_slots(doc_values, item_values),
                ),
            )
        ).alias("theirs"),
        F.array_compact(item_values).alias("ours"),
    )
    slot_matches = F.zip_with(
        let(F.col("ours"), _first_occurrence_pattern),
        let(F.col("theirs"), _first_occurrence_pattern),
        lambda a, b: a == b,
    )
    is_consistent = F.size(
        F.array_remove(slot_matches, False)
    ) >= rules.min_consistency * F.size("ours")
    return candidate_pairs.filter(F.col("same_template") & is_consistent).withColumn(
        "changed", F.col("ours") != F.col("theirs")
    )


def _extract_slot_values(tokens: Column, symbols: Column) -> Column:
    """Return the lowercased value at each slot position, and null elsewhere."""
    return F.zip_with(
        tokens, symbols, lambda token, symbol: F.when(_is_slot(symbol), F.lower(token))
    )


def _trim_boundary_slots(doc_values: Column, item_values: Column) -> Column:
    """Trim surrounding text that was merged into a slot run at either end of a matched excerpt.

    A boundary run is replaced with its expected value if their innermost words match. The expected value
    is the excerpt's value at an interior slot with the same item value, falling back to the item's value.
    """
    last_pos = F.size(doc_values) - 1

    def trim_slot(value: Column, pos: Column) -> Column:
        interior_values = F.filter(
            doc_values,
            lambda _, index: (index > 0)
            & (index < last_pos)
            & (item_values[index] == item_values[pos]),
        )
        expected = F.coalesce(F.get(interior_values, 0), item_values[pos])

        def edge_word_matches(side: int) -> Column:
            return F.substring_index(value, " ", side) == F.substring_index(
                expected, " ", side
            )

        return F.when(
            (pos == 0) & edge_word_matches(-1)
            | (pos == last_pos) & edge_word_matches(1),
            expected,
        ).otherwise(value)

    return F.transform(doc_values, trim_slot)


def _first_occurrence_pattern(values: Column) -> Column:
    """Map each value to its first position. Arrays that are equal up to a one-to-one renaming give the same result."""
    return F.transform(values, lambda value: F.array_position(values, value))
