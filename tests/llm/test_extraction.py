"""Test the linear-chain CRF against brute force, and extraction on unseen hand-written pages."""

import time
from itertools import product
from random import Random

import numpy as np
import pytest

from rimcast.llm import crf
from rimcast.llm.extraction import (
    extract_main_text,
    label_by_landmarks,
    extract_page_text,
    train_extractor,
)
from rimcast.llm.html_blocks import extract_leaf_blocks
from rimcast.llm.page_layouts import generate_layout_examples
from rimcast.llm.queries import read_table
from tests.llm.support import (
    make_corpus,
    sort_rows,
    generate_text,
    sample_dir,
    collect_sorted_tuples,
)

# All pages, including their notices and reader comments, are synthetic test data.
ONE, TWO, OTHER = (generate_text(seed, 45) + "." for seed in range(3))
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'
PAGES = {
    "landmarks": f"""<title>Title</title><header><h1>The Site</h1><nav>{MENU_HTML}</nav></header>
        <div id="cookieBanner"><p>{OTHER}</p><button>Accept</button></div>
        <main><article><header><h1>Head</h1><p class="byline">By A. Writer</p></header>
        <p>{ONE}<div class="ad-slot">{OTHER}</div><h2>Part</h2><p>Ok.<aside><p>{OTHER}</aside>
        <ul><li>first<li>second</ul><p>{TWO}</p><form><label>Your mail</label></form></article>
        <section id="comments"><article class="comment"><p>{OTHER}</p></article></section></main>
        <aside><h3>More</h3><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "class names": f"""<body class="has-sidebar"><div class="navbar">{MENU_HTML}</div>
        <div class="layout with-sidebar"><div class="entry-content"><h1>Head</h1><p>{ONE}</p>
        <h2>Part</h2><p>Ok.</p><ul><li>first</li><li>second</li></ul><p>{TWO}</p></div>
        <div class="sidebar"><p>{OTHER}</p></div></div><div id="footer">© The Site</div>""",
    "teasers": f"""<main><article><h1>Head</h1><p>{ONE}</p><h2>Part</h2><p>Ok.</p>
        <ul><li>first</li><li>second</li></ul><p>{TWO}</p>{MENU_HTML}</article>
        <article><h3><a href="/next">Next</a></h3><p>{generate_text(3, 20)}.</p></article></main>""",
    "no hints": f"""<div>{MENU_HTML}</div><div><h1>Head</h1><p>{ONE}</p><h2>Part</h2><p>Ok.</p>
        <ul><li>first</li><li>second</li></ul><p>{TWO}</p></div>
        <div><h3>More</h3>{MENU_HTML}</div><div>© 2020 The Site</div>""",
}
ARTICLE_TEXT = f"Head\n{ONE}\nPart\nOk.\nfirst\nsecond\n{TWO}"


def pages(spark, rows):
    renames = {"doc_id": "page_id", "text": "html", "lang": "url"}
    return (
        make_corpus(spark, rows)
        .withColumnsRenamed(renames)
        .selectExpr("*", "'theirs' AS text")
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(label_by_landmarks(read_table(spark, sample_dir(), "pages")))


def test_blocks_are_decoded_trimmed_and_exclude_hidden_content():
    html = """<!DOCTYPE html><style>p{}</style><script>var p = "</p>";</script><!-- <p>no -->
        <P> a&amp;b&nbsp; <b>c</b>d<br>e\n&#x4e2d;<p hidden>no<p>f<div>g</div>h<![odd[ x ]]>
        <table><tr><td>i<td><i>j</table></span><div style="display: none"><p>no</div>1 < 2"""
    assert [block.text for block in extract_leaf_blocks(html)] == [
        "a&b cd e 中",
        *"fghij",
        "1 < 2",
    ]


@pytest.mark.parametrize(
    "junk", ["<div>x", "<b>x", "<p><b>x", "</p>", "<a href='", "<!--", "<li>x"]
)
def test_unmatched_tags_are_parsed_in_linear_time(junk):
    start_time = time.monotonic()
    extract_leaf_blocks(junk * 30_000)
    assert time.monotonic() - start_time < 15


def test_viterbi_and_marginals_match_brute_force():
    rng = Random(1)
    examples = [
        crf.TrainingExample(
            [rng.sample("abcdef", 2) for _ in range(size)],
            [rng.random() < 0.5 for _ in range(size)],
            [False] * size,
        )
        for size in (1, 4, 7, 7)
    ]
    batch = crf._PaddedBatch(examples)
    weights = np.random.default_rng(1).normal(size=len(batch.names) + 8)
    model = crf.LinearChainCRF(
        dict(zip(batch.names, weights.tolist())), weights[-8:].reshape(2, 2, 2).tolist()
    )
    for (features, linked, _), marginals in zip(examples, batch.marginals(weights)[0]):
        label_sequences = list(product([False, True], repeat=len(linked)))
        scores = [
            sum(
                model.weights[name] * label
                for item, label in zip(features, labels)
                for name in item
            )
            + sum(
                model.steps[link][a][b]
                for link, a, b in zip(linked[1:], labels, labels[1:])
            )
            for labels in label_sequences
        ]
        assert (
            tuple(model.decode(features, linked)) == label_sequences[np.argmax(scores)]
        )
        expected = np.average(label_sequences, axis=0, weights=np.exp(scores))
        assert marginals[: len(linked)] == pytest.approx(expected)


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert extract_page_text(PAGES[layout], model) == ARTICLE_TEXT


def test_held_out_blocks_are_labelled_correctly(model):
    correct = []
    for html, labels in generate_layout_examples(100, seed=1):
        blocks = extract_leaf_blocks(html)
        predictions = model.decode(
            [b.features for b in blocks], [b.follows_sibling for b in blocks]
        )
        correct += [
            prediction == label for prediction, label in zip(predictions, labels)
        ]
    assert np.mean(correct) > 0.97


def test_edge_case_pages_produce_one_row_each(spark, model):
    expected_texts = {
        None: "",
        "": "",
        "<nav>Menu</nav>": "",
        PAGES["landmarks"]: ARTICLE_TEXT,
    }
    expected_texts[f"<article>{f'<p>{ONE}' * 3000}"] = "\n".join([ONE] * 3000)
    rows = [
        (page_id, html, None) for html in expected_texts for page_id in (1, 1, None)
    ]
    result = extract_main_text(pages(spark, rows), model)
    assert collect_sorted_tuples(result, "page_id", "url", "text") == sort_rows(
        (r[0], None, expected_texts[r[1]]) for r in rows
    )
    assert label_by_landmarks(pages(spark, rows)).count() == 2


def test_empty_input_still_trains_usable_model(spark):
    model = train_extractor(label_by_landmarks(pages(spark, [])))
    assert extract_page_text(PAGES["landmarks"], model) == ARTICLE_TEXT
    assert extract_main_text(pages(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        # Synthetic character references, far longer than any real ones.
        (f"<p>&#{'0' * 5000}65; &#{'7' * 5000}; &#233;</p>", ["A \ufffd é"]),
        ("<svg><title/><style /></svg><p>after an icon</p>", ["after an icon"]),
        (
            "<!--><p>one</p><!---><p>two</p><!-- gone --!><p>three</p>",
            ["one", "two", "three"],
        ),
    ],
    ids=["long references", "empty icon parts", "odd comments"],
)
def test_unusual_markup_preserves_text(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts
