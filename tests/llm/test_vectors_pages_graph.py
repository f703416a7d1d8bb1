"""Embedding links, connected components and page extraction against plain references."""

import numpy as np
import pytest

from starling.llm.graph import components
from starling.llm.pages import Page, choose, extract_pages
from starling.llm.vectors import embedding_links


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 70), (70, 50), (80, 80)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys((50, 60, 70), 50)}


@pytest.mark.parametrize("threshold", [0.95, 0.7])
def test_embedding_links_equal_brute_force(spark, threshold):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 12))
    rows = np.concatenate([c + draw.normal(scale=0.12, size=(draw.integers(1, 15), 12)) for c in centres]).astype(np.float32)
    rows = np.concatenate([rows, rows[:9], rows[:3] * 2])
    odd = [None, [0.0] * 12, [float("nan")] * 12, [1.0, None] * 6, [1.0, 2.0], []]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in embedding_links(table, threshold).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= threshold
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        group = np.array([group[line].min() for line in near])
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == group.tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_choice_keeps_no_child_without_its_parent():
    assert choose([0, 0, 1, 1, 0], np.array([0.5, -1.0, 3.0, -2.0, -1.0])).tolist() == [True, True, True, False, False]
    assert choose([0, 0, 1], np.array([0.5, -4.0, 3.0])).tolist() == [True, False, False]


def test_pages_without_their_surroundings(spark):
    text = "One sentence of the story, long enough to read. " * 4
    pages = [
        f"<nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>{text}<br><b>x</b>y&nbsp; z<p>{text}</article><footer>End</footer>",
        f"<div class=menu><a>Home</a></div><div class=content><p>{text}</p><div class=ad>Buy now</div><p>{text}</p></div>"
        f"<section id=comments><h3>Comments</h3><div class=comment><p>{text}</p></div></section>",
        None, "", "<script>var a = '<p>no</p>'</script><style>p{}</style>", "<p",
    ]
    table = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_pages(table).collect()}
    body = text.strip()
    assert found[0] == f"A & B {body} xy z {body}" and found[1] == f"{body} {body}"
    assert [found[i] for i in range(2, 6)] == [""] * 4


def test_text_after_hidden_elements_that_were_left_open(spark):
    body = ("One sentence of the story, long enough to read. " * 4).strip()
    pages = [f"<html><head><title>T</title><article><p>{body}</p></article>", f"<head><meta charset=utf-8><title>T</title><article><p>{body}</article>"]
    pages += [f"<body><article><div><{tag}>Menu</div><p>{body}</p></article>" for tag in ("button", "object", "svg", "select", "video")]
    pages += [f"<article><svg><path d=x /><p>{body}</p></article>", f"<article><p><button><div>a</div>b</button>{body}</p></article>",
              f"<article><svg><svg></svg><text>no</text></svg><p>{body}</p></article>"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    assert [r.text for r in extract_pages(table).orderBy("page_id").collect()] == [body] * len(pages)


def test_vectors_of_every_length_are_linked(spark):
    rows = [[1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 1.0, 0.0], [0.0, 1.0, 0.01], [1.0, 0.0], [1.0, 0.01], [0.0, 1.0], [2.0], [3.0], [-1.0]]
    found = embedding_links(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    assert [r.component_id for r in found] == [0, 0, 2, 2, 4, 4, 6, 7, 7, 9]
    assert [r.n_links for r in found] == [1, 1, 1, 1, 1, 1, 0, 1, 1, 0]


def test_sections_of_unknown_kinds_do_not_matter(spark):
    body = " ".join(f"Sentence {i} of the story goes on for a while." for i in range(12))
    sections = ["<![foo[ x ]]>", "<![if !IE]>", "<![CDATA[ x ]]>", "<![", "<![foo", "<!["]
    pages = [f"<html><body>{s if s.endswith('>') else ''}<article><p>{body}</p></article>{s}" for s in sections]
    found = extract_pages(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()
    assert len(found) == len(pages) and all(body in r.text for r in found)


def test_short_pages_and_link_lists_inside_articles(spark):
    body = ("One sentence of the story, long enough to read. " * 4).strip()
    links = "<ul><li><a href=a>First source</a></li><li><a href=b>Second source</a></li></ul>"
    pages = {
        "<html><body><p>Short text</p></body></html>": "Short text", "Hi": "Hi", "<h1>A title</h1><p>Short.</p>": "A title Short.",
        "<nav><ul><li><a>Home</a></li><li><a>About</a></li></ul></nav><p>Short text</p><footer>Copyright</footer>": "Short text",
        f"<nav><a>Home</a></nav><article><p>{body}</p>{links}<p>{body}</p></article><footer>End</footer>": f"{body} First source Second source {body}",
        f"<article><p>{body}</p><div class=related>{links}</div></article>": body,
    }
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    assert [r.text for r in extract_pages(table).orderBy("page_id").collect()] == list(pages.values())


def test_deeply_nested_pages_are_read_in_one_pass():
    page = Page("<x-box>" * 50_000 + "deep" + "</x-box>" * 50_000 + "<p>after")
    assert page.text[-3] == "deep" and page.text[-1] == "after" and page.parent[-2] == 0
