"""Detect benchmark items in documents, including copies with changed numbers, names and units.

Both sides are normalized to templates: "Tom buys 3 kg" and "Mary Ann buys twelve pounds" both
become ``<name> buys <number> <unit>``. Sliding windows over these templates are joined by hash.
Aligned matching windows form an occurrence of an item, whose slots must be filled consistently:
the name that replaces Tom must do so throughout. A second, literal variant is matched without
slots to catch copies that lost their capitalization.

Many items and documents may share a phrase, so two optimizations prevent a join explosion.
Documents that share the same windows with the benchmark are deduplicated before scoring, and an
item's frequent or mostly-slot windows are looked up only where another of its windows has matched.
Neither changes the result.
"""

import re
import unicodedata
from array import array
from bisect import bisect_left, bisect_right
from collections import ChainMap, Counter
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    explode,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from rimcast.llm.documents import (
    KEY_FIELD,
    KEY_TYPE,
    hint_shuffle_hash,
    to_keyed_text,
    row_key,
    checkpoint_and_cleanup,
    exclude_keys,
)
from rimcast.llm.shared import BloomFilter, WorkerLocal
from rimcast.llm.words import (
    Batches,
    WordCache,
    WordBatch,
    segment_ids,
    remaining_in_segment,
    mark_run_starts,
    split_batches,
    window_hashes,
)
from rimcast.operators.joins import lookup_join

MAX_BROADCAST_KEYS = 1 << 19

# A token is the 64-bit hash of its text, with its kind in the two lowest bits.
PLAIN, NUMBER, UNIT, NAME = range(4)
_TOKEN_KIND_MASK = 3
# Sentinel for trailing punctuation. It stops adjacent slots from merging and is then dropped.
_PAUSE, _PAUSE_MARKS = 0, '.,;:!?)]"”'

# English number words, units, and common sentence openers that are capitalized but are not names.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)
UNITS = (
    frozenset(
        """% ° $ € £ ¥ mm cm m km ft yd mg g kg oz lb lbs ml l mph kph ms sec min hr hrs kb mb gb
    percent inch inches foot feet celsius fahrenheit yen""".split()
    )
    | {
        unit + plural
        for unit in """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
    mile gram kilogram ounce pound ton milliliter liter litre gallon second minute hour day week
    month year cent dollar euro degree watt volt joule""".split()
        for plural in ("", "s")
    }
)
SENTENCE_OPENERS = frozenset(
    """a after and are as at before but by calculate can did do does each find for from given
    how i if in is it let of on she so suppose that the then there they this to we what when where
    which while who why with you""".split()
)

# Canonical forms of words that vary with a name or a number.
CANONICAL_WORD_FORMS = dict(
    he="she", him="her", his="her", hers="her", himself="herself", an="a"
)

# Kana and Han are written without spaces, so each character is a token.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_TOKEN = re.compile(rf"[^\W\d_{_CJK_RANGES}]+|\d+(?:[.,:/]\d+)*|[%°$€£¥{_CJK_RANGES}]")
_PRICE = re.compile(r"([$€£¥])(\d+(?:[.,]\d+)*)")
_WINDOW_SCHEMA = (
    f"{KEY_FIELD}, place int, n_tokens int, template long, tokens array<long>"
)


class ContaminationRules(NamedTuple):
    """Thresholds at which an occurrence of an item contaminates a document.

    Its consistent windows of ``window`` tokens must cover ``passage_words`` of the item's non-slot
    words. If it has no name conflicts, ``min_coverage`` of the item with ``min_words`` is enough.
    """

    window: int = 6
    min_coverage: float = 0.7
    min_words: int = 5
    passage_words: int = 13


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Report whether each row of ``docs`` contains a benchmark item ``(item_id, text)``.

    The output columns are ``doc_id``, ``contaminated``, ``n_items`` and, for the best-covered item,
    ``item_id``, ``coverage`` and ``reparameterised`` (a slot value differs from the item's).
    Matching ignores case, punctuation and whitespace. Null and empty texts never match on either
    side. Each row is evaluated only on its full text, so ids may be null or duplicated. Duplicate
    items count once, and coverage ties go to the highest item id. Other columns are ignored.
    Empty ``docs`` returns no rows, and an empty benchmark marks every document as clean.
    """
    return (
        docs.select(row_key())
        .join(find_contaminated_documents(docs, benchmark, rules), "key", "left")
        .select(
            "key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
            coalesce(~col("best.verbatim"), lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``detect_contamination`` marks as clean, with all columns.

    Usually few documents are contaminated, so their keys are broadcast to avoid shuffling the text.
    """
    contaminated_keys = find_contaminated_documents(docs, benchmark, rules).select(
        "key"
    )
    can_broadcast = contaminated_keys.count() <= MAX_BROADCAST_KEYS
    return exclude_keys(
        docs,
        (
            broadcast(contaminated_keys)
            if can_broadcast
            else hint_shuffle_hash(contaminated_keys)
        ),
    )


def find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``(key, n_items, best)`` for each contaminated document.

    ``best`` holds the ``coverage``, ``verbatim`` and ``item_id`` of the best-covered item.
    Document windows are pruned before the shuffle with a Bloom filter of the benchmark's windows.
    The filter has a fixed size and the join runs in Spark, so the benchmark may be of any size.
    """
    item_windows = checkpoint_and_cleanup(_build_item_windows(benchmark, rules))
    excerpts = checkpoint_and_cleanup(_extract_shared_excerpts(docs, item_windows))
    hits = _match_windows(
        excerpts, checkpoint_and_cleanup(_with_leads(item_windows, rules)), rules
    )
    best_match = F.max(
        struct("coverage", "verbatim", col("item.doc_id").alias("item_id"))
    )
    excerpt_scores = (
        _judged(hits, rules)
        .groupBy("excerpt", "item")
        .agg(best_match.alias("best"))
        .groupBy("excerpt")
        .agg(count("*").alias("n_items"), F.max("best").alias("best"))
    )
    return checkpoint_and_cleanup(
        lookup_join(excerpts.drop("windows"), excerpt_scores, "excerpt").drop("excerpt")
    )


def _extract_shared_excerpts(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return ``(key, windows, excerpt)``: each document's matching windows and their SHA-256.

    Positions are relative to the first matching window, so surrounding text has no effect.
    """
    templates = item_windows.select("template", "has_slots").distinct()
    has_slots = col("has_slots")
    position = col("place")

    def to_relative_position(window: Column) -> Column:
        first_position = when(window["has_slots"], col("first_slotted")).otherwise(
            col("first_plain")
        )
        return window.withField("place", window["place"] - first_position).dropFields(
            "has_slots"
        )

    return (
        lookup_join(_build_document_windows(docs, item_windows), templates, "template")
        .groupBy("key")
        .agg(
            collect_set(struct(has_slots, position, "template", "tokens")).alias(
                "windows"
            ),
            F.min(when(has_slots, position)).alias("first_slotted"),
            F.min(when(~has_slots, position)).alias("first_plain"),
        )
        .select(
            "key",
            transform(sort_array("windows"), to_relative_position).alias("windows"),
        )
        .withColumn("excerpt", unhex(sha2(col("windows").cast("string"), 256)))
    )


def _may_meet_thresholds(
    n_covered: Column, n_words: Column, rules: ContaminationRules
) -> Column:
    """Check whether ``n_covered`` tokens, ``n_words`` of them non-slot, could meet the rules."""
    is_item_match = (n_covered / col("n_tokens") >= rules.min_coverage) & (
        n_words >= rules.min_words
    )
    return is_item_match | (n_words >= rules.passage_words)


def _with_leads(item_windows: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Add the prefix filter flag ``leads``, true for some window of every qualifying occurrence.

    Each item defers as many windows as cannot meet the thresholds together: first those with no
    non-slot word, then those with one, then the most frequent.
    """
    shared_template_counts = (
        item_windows.groupBy("template").count().filter("count > 1")
    )
    deferral_order = (least("n_words", lit(2)), desc_nulls_last("count"), "place")
    token_spec = Window.partitionBy("key", "has_slots", col("place") + col("offset"))
    cumulative_spec = Window.partitionBy("key", "has_slots").orderBy(*deferral_order)
    is_new = col("is_new")
    is_word = col("token").bitwiseAND(_TOKEN_KIND_MASK) == PLAIN
    n_covered, n_words = (
        count_if(condition).over(cumulative_spec)
        for condition in (is_new, is_new & is_word)
    )
    is_distinctive = col("count").isNull() & (col("n_words") >= 2)
    return (
        lookup_join(item_windows, shared_template_counts, "template", "left")
        .repartition("key", "has_slots")
        .select("*", posexplode("tokens").alias("offset", "token"))
        .withColumn(
            "is_new", row_number().over(token_spec.orderBy(*deferral_order)) == 1
        )
        .withColumn(
            "leads", is_distinctive | _may_meet_thresholds(n_covered, n_words, rules)
        )
        .filter(col("offset") == 0)
        .select(*item_windows.columns, "leads")
    )


def _match_windows(
    excerpts: DataFrame, item_windows: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the matching windows of each distinct excerpt-item pair that shares a lead window.

    A slot-only window would match throughout a table, so it is also joined on position, and only
    where it could be part of an occurrence (see ``_group_occurrences``).
    """
    excerpt_windows = excerpts.select("excerpt", inline("windows")).distinct()
    items = item_windows.withColumnsRenamed(
        {"key": "item", "place": "item_place", "tokens": "item_tokens"}
    )
    variant_keys = ["item", "has_slots"]
    lead_hits = checkpoint_and_cleanup(
        lookup_join(excerpt_windows, items.filter("leads"), "template")
    )
    candidate_pairs = lead_hits.select("excerpt", *variant_keys).distinct()
    deferred_windows = lookup_join(
        candidate_pairs, items.filter("NOT leads AND n_words > 0"), variant_keys
    )
    hits = lead_hits.unionByName(
        deferred_windows.join(excerpt_windows, ["excerpt", "template"])
    )

    slot_only_windows = items.filter("NOT leads AND n_words = 0")
    shift = col("place") - col("item_place")
    tolerance = rules.window - 1
    nearby_shifts = explode(sequence(shift - tolerance, shift + tolerance)).alias(
        "shift"
    )
    anchor_hits = lookup_join(
        hits,
        slot_only_windows.select(*variant_keys).distinct(),
        variant_keys,
        "left_semi",
    )
    slot_only_candidates = (
        lookup_join(
            anchor_hits.select("excerpt", *variant_keys, nearby_shifts).distinct(),
            slot_only_windows,
            variant_keys,
        )
        .withColumn("place", col("item_place") + col("shift"))
        .drop("shift")
    )
    return hits.unionByName(
        slot_only_candidates.join(excerpt_windows, ["excerpt", "template", "place"])
    )


def _judged(hits: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return ``(excerpt, item, coverage, verbatim)`` for each item variant that meets the rules."""
    shift = (col("place") - col("item_place")).alias("shift")
    windows = collect_list(struct(shift, "item_place", "item_tokens", "tokens"))
    max_covered = size("windows") * rules.window
    candidates = (
        hits.groupBy("excerpt", "item", "has_slots", "n_tokens")
        .agg(sort_array(windows).alias("windows"))
        .filter(_may_meet_thresholds(max_covered, max_covered, rules))
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(batch["windows"], batch["n_tokens"].to_pylist())
            scores = [
                _score_best_occurrence(windows.as_py(), n_tokens, rules)
                for windows, n_tokens in rows
            ]
            coverage, verbatim = map(pa.array, zip(*scores))
            columns = [batch["excerpt"], batch["item"], coverage, verbatim]
            yield pa.record_batch(columns, ["excerpt", "item", "coverage", "verbatim"])

    schema = f"excerpt binary, item {KEY_TYPE}, coverage double, verbatim boolean"
    return candidates.mapInArrow(score_batches, schema).filter("coverage > 0")


def _build_item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Split items into windows with a non-slot count ``n_words``. A short item is one window."""

    def generate_windows(batches: Batches) -> Batches:
        token_cache = WordCache(_tokenize_word, np.uint64)
        for batch in split_batches(batches):
            for variant in _tokenize_variants(token_cache, batch["text"]):
                cumulative_words = np.concatenate(
                    [[0], np.cumsum(variant.tokens & _TOKEN_KIND_MASK == PLAIN)]
                )
                widths = np.minimum(np.diff(variant.bounds), rules.window)[
                    segment_ids(variant.bounds)
                ]
                in_bounds = remaining_in_segment(variant.bounds) >= widths
                for width in range(
                    min(rules.min_words, rules.window), rules.window + 1
                ):
                    starts = np.flatnonzero(in_bounds & (widths == width))
                    word_counts = pa.array(
                        cumulative_words[starts + width] - cumulative_words[starts],
                        pa.int32(),
                    )
                    windows = variant.windows(
                        batch["key"], variant.hashes(width), starts, width
                    )
                    has_slots = pa.repeat(variant.has_slots, len(starts))
                    yield windows.append_column("has_slots", has_slots).append_column(
                        "n_words", word_counts
                    )

    items = to_keyed_text(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    return items.mapInArrow(
        generate_windows, f"{_WINDOW_SCHEMA}, has_slots boolean, n_words int"
    )


def _build_document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    widths = [
        row[0] for row in item_windows.select(size("tokens")).distinct().collect()
    ]
    bloom_filter = BloomFilter(item_windows, "template", cell_bits=20)
    token_cache = WorkerLocal(
        docs.sparkSession, lambda: WordCache(_tokenize_word, np.uint64)
    )

    def generate_candidate_windows(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            for variant in _tokenize_variants(token_cache.get(), batch["text"]):
                for width in widths:
                    hashes = variant.hashes(width)
                    starts = np.flatnonzero(bloom_filter.may_hold(hashes))
                    text_ends = variant.bounds[
                        np.searchsorted(variant.bounds, starts, "right")
                    ]
                    starts = starts[starts + width <= text_ends]
                    yield variant.windows(batch["key"], hashes, starts, width)

    return to_keyed_text(docs).mapInArrow(generate_candidate_windows, _WINDOW_SCHEMA)


def _tokenize_word(word: str) -> bytes:
    # Move the currency symbol after the amount so that "$5" fills the same slots as "5 dollars".
    tokens = array("Q")
    word = _PRICE.sub(r"\2\1", unicodedata.normalize("NFKC", word))
    for token in _TOKEN.findall(word):
        normalized = token.casefold()
        normalized = CANONICAL_WORD_FORMS.get(normalized, normalized)
        if token[0].isdigit() or normalized in NUMBER_WORDS:
            kind = NUMBER
        elif normalized in UNITS:
            kind = UNIT
        elif (
            token[0].isupper()
            and not token.isupper()
            and normalized not in SENTENCE_OPENERS
        ):
            kind = NAME
        else:
            kind = PLAIN
        tokens.append(
            xxhash.xxh3_64_intdigest(normalized.encode()) & ~_TOKEN_KIND_MASK | kind
        )
    if tokens and tokens[-1] & _TOKEN_KIND_MASK and word.rstrip()[-1] in _PAUSE_MARKS:
        tokens.append(_PAUSE)
    return tokens.tobytes()


class _TokenizedBatch(NamedTuple):
    """The tokens of a batch of texts, and a template that replaces each slot with its kind."""

    has_slots: bool
    tokens: np.ndarray
    template: np.ndarray
    bounds: np.ndarray

    def hashes(self, width: int) -> np.ndarray:
        return window_hashes(self.template, width) ^ np.uint64(self.has_slots)

    def windows(
        self, keys: pa.Array, hashes: np.ndarray, starts: np.ndarray, width: int
    ) -> pa.RecordBatch:
        text_indices = np.searchsorted(self.bounds, starts, "right") - 1
        tokens = self.tokens[starts[:, None] + np.arange(width)].view(np.int64).ravel()
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
        return pa.record_batch(
            {
                "key": keys.take(text_indices),
                "place": (starts - self.bounds[text_indices]).astype(np.int32),
                "n_tokens": np.diff(self.bounds)[text_indices].astype(np.int32),
                "template": hashes[starts].view(np.int64),
                "tokens": pa.ListArray.from_arrays(offsets, tokens),
            }
        )


def _tokenize_variants(
    token_cache: WordCache, texts: pa.Array
) -> Iterator[_TokenizedBatch]:
    words = WordBatch(texts)
    tokens, bounds = token_cache(words.array(), words.bounds)
    kinds = tokens & _TOKEN_KIND_MASK
    values = tokens ^ kinds
    is_token = tokens != _PAUSE
    literal_tokens = values[is_token]
    n_sentinels_before = np.searchsorted(np.flatnonzero(~is_token), bounds)
    yield _TokenizedBatch(
        False, literal_tokens, literal_tokens, bounds - n_sentinels_before
    )
    # Merge adjacent slot tokens of the same kind, such as "Mary Ann" or "twenty five".
    run_starts = np.flatnonzero(
        (mark_run_starts(kinds, segment_ids(bounds)) | (kinds == PLAIN)) & is_token
    )
    kinds = kinds[run_starts]
    tokens = np.add.reduceat(values, run_starts) | kinds
    template = np.where(kinds == PLAIN, tokens, kinds)
    yield _TokenizedBatch(True, tokens, template, np.searchsorted(run_starts, bounds))


def _score_best_occurrence(
    windows: Sequence[dict], n_tokens: int, rules: ContaminationRules
) -> tuple[float, bool]:
    """Return ``(coverage, verbatim)`` for the best qualifying occurrence, or ``(0.0, False)``."""
    best_score = (0.0, False)
    for occurrence in _group_occurrences(windows, n_tokens, rules.window):
        alignments = _align_tokens(occurrence)
        conflicts = _find_slot_conflicts(alignments)
        matched = dict(
            ChainMap(
                *(
                    alignment
                    for alignment in alignments
                    if conflicts.isdisjoint(alignment.values())
                )
            )
        )
        coverage = len(matched) / n_tokens
        n_words = sum(
            item_token & _TOKEN_KIND_MASK == PLAIN for item_token, _ in matched.values()
        )
        has_consistent_names = not any(
            slot & _TOKEN_KIND_MASK == NAME for slot, _ in conflicts
        )
        is_item_match = (
            has_consistent_names
            and coverage >= rules.min_coverage
            and n_words >= rules.min_words
        )
        if is_item_match or n_words >= rules.passage_words:
            best_score = max(
                best_score,
                (
                    coverage,
                    all(
                        item_token == doc_token
                        for item_token, doc_token in matched.values()
                    ),
                ),
            )
    return best_score


def _group_occurrences(
    windows: Sequence[dict], n_tokens: int, width: int
) -> Iterator[Sequence[dict]]:
    """Group windows, sorted by shift, that align the item to nearly the same document position.

    Only non-slot words anchor that position, since slots alone match anywhere in a list. A full
    template match is also yielded as its own occurrence, regardless of adjacent matches. So are an
    edited copy's windows with two or more non-slot words, since the template cannot show where a
    list entry was inserted or deleted.
    """
    get_shift = itemgetter("shift")
    anchor_shifts = sorted(
        {get_shift(window) for window in windows if _count_plain_words(window)}
    )
    start = 0
    for end in range(1, len(anchor_shifts) + 1):
        if (
            end == len(anchor_shifts)
            or anchor_shifts[end] - anchor_shifts[end - 1] >= width
        ):
            group_start = bisect_right(
                windows, anchor_shifts[start] - width, key=get_shift
            )
            group = windows[
                group_start : bisect_left(
                    windows, anchor_shifts[end - 1] + width, key=get_shift
                )
            ]
            yield group
            shift_groups = (list(subgroup) for _, subgroup in groupby(group, get_shift))
            yield from (
                subgroup
                for subgroup in shift_groups
                if n_tokens - width < len(subgroup) < len(group)
            )
            if end - start > 1:
                yield [window for window in group if _count_plain_words(window) >= 2]
            start = end


def _count_plain_words(window: dict) -> int:
    return sum(token & _TOKEN_KIND_MASK == PLAIN for token in window["item_tokens"])


def _align_tokens(occurrence: Sequence[dict]) -> list[dict[int, tuple[int, int]]]:
    """For each item window, map item positions to ``(item token, document token)`` pairs.

    A list also matches itself shifted by a few entries. Contiguous runs of windows are therefore
    ranked by whether they have non-slot words, then by length, and no item window or slot on
    either side is paired twice.
    """
    grouped_runs = groupby(
        enumerate(occurrence), lambda w: (w[1]["shift"], w[1]["item_place"] - w[0])
    )
    runs = [[window for _, window in run] for _, run in grouped_runs]
    runs.sort(
        key=lambda run: (any(map(_count_plain_words, run)), len(run)), reverse=True
    )
    alignments, item_shifts, doc_shifts = {}, {}, {}
    for window in chain(*runs):
        shift = window["shift"]
        start = window["item_place"]
        if start in alignments:
            continue
        pairs = {}
        for position, pair in enumerate(
            zip(window["item_tokens"], window["tokens"]), start
        ):
            if pair[0] & _TOKEN_KIND_MASK == PLAIN:
                pairs[position] = pair
            elif (
                item_shifts.get(position, shift)
                == shift
                == doc_shifts.get(position + shift, shift)
            ):
                item_shifts[position] = doc_shifts[position + shift] = shift
                pairs[position] = pair
        if pairs:
            alignments[start] = pairs
    return list(alignments.values())


def _find_slot_conflicts(
    alignments: Sequence[dict[int, tuple[int, int]]],
) -> set[tuple[int, int]]:
    """Return the ``(slot, value)`` pairs that conflict with the best-supported slot assignment.

    Each item value maps to a single replacement, and two names never share a replacement.
    A slot at the start of the item is ignored, since it may have merged with preceding words.
    """
    support = Counter(
        pair
        for alignment in alignments
        for position, pair in alignment.items()
        if position and pair[0] & _TOKEN_KIND_MASK
    )
    assignments: dict[int, int] = {}
    for (slot, value), _ in support.most_common():
        if slot & _TOKEN_KIND_MASK != NAME or value not in assignments.values():
            assignments.setdefault(slot, value)
    return support.keys() - assignments.items()
