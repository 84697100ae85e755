"""Test detection of verbatim and reparameterised benchmark items. All questions are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from rimcast.llm import decontamination
from rimcast.llm.decontamination import detect_contamination, drop_contaminated
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

QUESTION_TEMPLATE = "{0} has {2} {4} of flour and gives {3} {4} to {1}. How much does {0} keep after paying {1}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 12, 5, "kg")
PASSAGE = generate_text("passage", 60)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "Who painted the night watch?"),
    (4, "Yes or no?"),
    (5, None),
    (6, ""),
    (7, "Nina earns $12 an hour and saves half of her pay. What has she saved by May?"),
    (None, "一个水池有两个进水管同时打开需要多久"),
]
DISTANCE_QUESTION_TEMPLATE = (
    "{} ran {} km, {} {} km, {} {} km and {} {} km. How far did they run in total?"
)
MEAN_QUESTION_TEMPLATE = "Find the mean of the numbers {}."


def listed(values):
    return ", ".join(map(str, values))


def embedded(text):
    return f"{generate_text(text, 30)} {text} {generate_text('after', 30)}"


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.fixture
def judged_pairs(monkeypatch):
    """Record the number of distinct (excerpt, item) candidate pairs the join produces per run."""
    counts = []
    original_judged = decontamination._judged

    def count_pairs(hits, rules):
        counts.append(hits.select("excerpt", "item").distinct().count())
        return original_judged(hits, rules)

    monkeypatch.setattr(decontamination, "_judged", count_pairs)
    return counts


def test_detects_consistent_variants_and_ignores_near_misses(spark):
    words = PASSAGE.split()
    cases = {
        ORIGINAL_QUESTION: (1, False),
        ORIGINAL_QUESTION.upper().replace(" ", "\n").replace(".", " ;"): (1, False),
        QUESTION_TEMPLATE.format(
            "Mary Jane", "Zoë", "1,250.5", "twenty five", "pounds"
        ): (1, True),
        f"Exercise\n{QUESTION_TEMPLATE.format('Ann', 'Tom', 5, 12, 'kg')} Answer": (
            1,
            True,
        ),
        " ".join(words[20:34]): (2, False),
        " ".join([*words[:10], "edited", "twice", *words[11:22]]): (2, False),
        "who painted the Night Watch": (3, False),
        "Ali earns 90 euros a day and saves half of his pay. What has he saved by June?": (
            7,
            True,
        ),
        "问题：一个水池有两个进水管同时打开需要多久？": (None, False),
    }
    clean_texts = [
        "Bob has 3 kg of flour and gives 1 kg to Sue. How much does Kim keep after paying Joe?",
        QUESTION_TEMPLATE.format("Bob", "Bob", 3, 1, "kg"),
        " ".join(words[20:32]),
        f"{' '.join(words[:7])} {generate_text('between', 50)} {' '.join(words[7:14])}",
        "Yes or no?",
        "Who painted the garden fence?",
    ]
    docs = make_corpus(spark, enumerate(map(embedded, [*cases, *clean_texts])))
    result = detect_contamination(docs, benchmark(spark))
    expected = [(True, 1, *case) for case in cases.values()] + [
        (False, 0, None, False)
    ] * len(clean_texts)
    columns = ("doc_id", "contaminated", "n_items", "item_id", "reparameterised")
    assert collect_sorted_tuples(result, *columns) == sort_rows(
        (doc_id, *values) for doc_id, values in enumerate(expected)
    )


def test_variants_are_scored_separately_and_windows_do_not_span_documents(spark):
    variants = [
        QUESTION_TEMPLATE.format(*values)
        for values in (("Al", "Bo", 1, 2, "g"), ("Cy", "Di", 3, 4, "oz"))
    ]
    words = PASSAGE.split()
    rows = [
        (1, " and ".join([*variants, PASSAGE])),
        (2, " ".join(words[:8])),
        (3, " ".join(words[8:16])),
    ]
    result = detect_contamination(
        make_corpus(spark, rows, partitions=1).sortWithinPartitions("doc_id"),
        benchmark(spark),
    )
    assert collect_sorted_tuples(result, "doc_id", "n_items", "coverage") == [
        (1, 2, 1.0),
        (2, 0, 0.0),
        (3, 0, 0.0),
    ]


def test_reparameterised_slot_heavy_questions_match_with_full_coverage(spark):
    # No window of this template contains two literal words.
    sparse_template = "Add {0} to {0} then {0} minus {0} plus {0}."
    items = [
        DISTANCE_QUESTION_TEMPLATE.format("Tom", 5, "Ann", 7, "Bob", 3, "Sue", 9),
        MEAN_QUESTION_TEMPLATE.format(listed([12, 15, 18, 22, 30, 41, 7, 9, 3, 14])),
        sparse_template.format(listed(range(7))).lower(),
    ]
    variants = [
        DISTANCE_QUESTION_TEMPLATE.format("Kim", 8, "Joe", 2, "Eve", 6, "Max", 4),
        MEAN_QUESTION_TEMPLATE.format(listed(range(50, 60))),
        sparse_template.format(listed(range(20, 27))).lower(),
    ]
    clean_texts = [
        DISTANCE_QUESTION_TEMPLATE.format("Kim", 8, "Joe", 2, "Joe", 6, "Max", 4),
        f"The winning tickets were {listed(range(50, 60))}.",
    ]
    docs = make_corpus(spark, enumerate(map(embedded, variants + clean_texts)))
    result = detect_contamination(docs, benchmark(spark, list(enumerate(items))))
    assert collect_sorted_tuples(
        result, "doc_id", "item_id", "coverage", "reparameterised"
    ) == [
        *((n, n, 1.0, True) for n in range(3)),
        *((n, None, 0.0, False) for n in (3, 4)),
    ]


def test_list_matching_at_multiple_offsets_is_aligned_once(spark):
    def make_race_question(names, start):
        legs = (f"{name} {n} km" for n, name in enumerate(names.split(), start))
        return f"They ran: {' and '.join(legs)}. Who won?"

    def make_sort_question(values):
        return f"Can you sort {listed(values)} by size?"

    def make_mode_question(values):
        return (
            f"Name the mode of these: {listed(values)}. Then say how often it comes up."
        )

    samples = [16, 29, 1, 48, 55, 23, 29, 27, 55, 28, 55, 4]
    items = [
        (1, make_race_question("Tom Ann Bob Sue Pat", 1)),
        (2, make_sort_question(range(15))),
        (3, f"Work out by hand and write down the exact sum of {listed(range(8))}."),
        (4, make_mode_question(samples)),
    ]
    inconsistent = make_race_question("Kim Joe Kim Max Joe", 10)
    consistent = make_race_question("Kim Joe Eve Max Lou", 20)
    cases = {
        consistent: 1.0,
        inconsistent: 0.0,
        f"{inconsistent} {consistent}": 1.0,
        make_sort_question(range(100, 117)): 1.0,
        make_sort_question(range(100, 113)): 0.9,
        make_sort_question(range(100, 106)): 0.0,
        f"Work out by hand and write down the exact total sum of {listed(range(20, 28))}.": 1.0,
        make_mode_question(100 + sample for sample in samples[:10] + samples[11:]): 19
        / 24,
    }
    result = detect_contamination(
        make_corpus(spark, enumerate(map(embedded, cases))), benchmark(spark, items)
    )
    assert collect_sorted_tuples(result, "doc_id", "coverage") == list(
        enumerate(cases.values())
    )


def test_numeric_windows_are_joined_only_near_matching_words(spark, monkeypatch):
    counts = []
    original_judged = decontamination._judged

    def count_hits(hits, rules):
        counts.append(hits.count())
        return original_judged(hits, rules)

    monkeypatch.setattr(decontamination, "_judged", count_hits)
    numbers = listed(range(100, 1100))
    docs = make_corpus(
        spark,
        [
            (1, numbers),
            (
                2,
                f"{MEAN_QUESTION_TEMPLATE.format(listed(range(50, 80)))} See {numbers}",
            ),
        ],
    )
    items = benchmark(spark, [(1, MEAN_QUESTION_TEMPLATE.format(listed(range(30))))])
    result = detect_contamination(docs, items)
    assert collect_sorted_tuples(result, "doc_id", "coverage") == [(1, 0.0), (2, 1.0)]
    monkeypatch.setattr(
        decontamination,
        "_with_leads",
        lambda windows, _: windows.withColumn("leads", lit(True)),
    )
    assert collect_sorted_tuples(
        detect_contamination(docs, items), "*"
    ) == collect_sorted_tuples(result, "*")
    assert counts[0] * 100 < counts[1]


def test_common_phrase_creates_no_candidate_pairs_but_counts_towards_coverage(
    spark, judged_pairs
):
    phrase = "which of the following best describes the"
    items = [
        (n, f"{phrase} {generate_text(n, 5, ['ka', 'ko', 'ku', 'mi', 'mo'])}")
        for n in range(100)
    ]
    items.append((100, f"{phrase} tides near a rocky coast"))
    rows = [(n, f"{phrase} {generate_text(n, n + 1)} {phrase}") for n in range(100)]
    docs = make_corpus(spark, [*rows, (100, embedded(items[100][1]))])
    result = detect_contamination(docs, benchmark(spark, items)).filter("contaminated")
    assert collect_sorted_tuples(result, "doc_id", "item_id", "coverage") == [
        (100, 100, 1.0)
    ]
    assert judged_pairs == [1]


def test_passage_shared_across_documents_is_scored_once_per_item(spark, judged_pairs):
    instruction = generate_text("instruction", 20)
    items = [
        (n, f"{instruction} question {generate_text(('item', n), 9)}")
        for n in range(50)
    ]
    rows = [
        (n, f"{generate_text(n, n)} {instruction} {generate_text(-n, 9)}")
        for n in range(200)
    ]
    result = detect_contamination(make_corpus(spark, rows), benchmark(spark, items))
    assert collect_sorted_tuples(result, "n_items") == [(50,)] * 200
    assert judged_pairs == [50]


def test_window_pruning_does_not_change_results(spark, monkeypatch):
    rng = Random(3)
    phrases = [generate_text(n, rng.randint(3, 9)) for n in range(20)] + [
        "Tom has 3 kg",
        "Al has 9 oz",
    ]

    def make_random_rows(count, max_phrases):
        lengths = (rng.randint(1, max_phrases) for _ in range(count))
        return list(enumerate(" ".join(rng.choices(phrases, k=n)) for n in lengths))

    docs = make_corpus(spark, make_random_rows(150, 6))
    items = benchmark(spark, make_random_rows(40, 4))
    result = detect_contamination(docs, items)
    assert 20 < result.filter("contaminated").count() < 130
    monkeypatch.setattr(
        decontamination,
        "_with_leads",
        lambda windows, _: windows.withColumn("leads", lit(True)),
    )
    assert collect_sorted_tuples(
        detect_contamination(docs, items), "*"
    ) == collect_sorted_tuples(result, "*")


def test_edge_case_rows_are_preserved_unless_contaminated(spark):
    contaminated_rows = [
        (9006, PASSAGE),
        (None, ORIGINAL_QUESTION),
        (1, f"{generate_text(1, 40_000)} {PASSAGE}"),
    ] * 2
    docs = make_corpus(spark, make_edge_case_rows() + contaminated_rows)
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(
        clean_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(make_edge_case_rows())


def test_handles_empty_corpus_or_benchmark(spark):
    assert detect_contamination(make_corpus(spark, []), benchmark(spark)).count() == 0
    result = detect_contamination(
        make_corpus(spark, make_edge_case_rows()), benchmark(spark, [])
    )
    assert collect_sorted_tuples(result, "contaminated") == [(False,)] * len(
        make_edge_case_rows()
    )
