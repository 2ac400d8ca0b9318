"""Subwords, languages, page texts, passages and near duplicates against the library, brute force or worked examples.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from groupcast.llm import components, html, language, near_duplicates, passages, subwords
from groupcast.llm.jobs import subword_model

SCHEMA = "doc_id long, text string, document string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\t ", "a", "a\x00b", "  two  spaces ", "▁", "naïve café 日本語 😀", "x" * 5000, "né́e " * 2000]


def rows(spark, texts, first=0):
    """Documents with an extra column whose name is that of a result column."""
    return spark.createDataFrame([(first + at, text, "own") for at, text in enumerate(texts)], SCHEMA)


def made_up(seed: int, count: int, words: int) -> list[str]:
    draw = random.Random(seed)
    known = ["".join(draw.choices("abcdefghij", k=draw.randint(1, 5))) for _ in range(300)]
    return [" ".join(draw.choices(known, k=words)) for _ in range(count)]


def test_subwords_equal_the_library(spark):
    with open(subword_model(), "rb") as file:
        library = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    texts = ODD + made_up(1, 50, 40)
    found = {row["document"]["doc_id"]: row for row in subwords.encode(rows(spark, texts), subword_model(), decoded=True).collect()}
    for number, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[number]["ids"] == ids
        assert found[number]["text"] == library.decode(ids)
        assert found[number]["document"]["document"] == "own"


def test_any_ids_decode_like_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=subword_model())
    draw = random.Random(2)
    lists = [[draw.randrange(300) for _ in range(draw.randint(0, 9))] for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(lists)), "number int, ids array<int>")
    found = {row["document"]["number"]: row["text"] for row in subwords.decode(table, subword_model()).collect()}
    assert found == {number: library.decode(ids) for number, ids in enumerate(lists)}


def test_language_is_learned_and_found(spark):
    english = ["the house stands on the other side of the road", "they would rather have another cup of tea", "this is the weather that we like"]
    german = ["das haus steht auf der anderen seite der strasse", "sie möchten lieber noch eine tasse tee haben", "das ist das wetter das wir mögen"]
    learned = spark.createDataFrame([(text, "en") for text in english] + [(text, "de") for text in german] + [("x", None), (None, "fr")], "text string, lang string")
    profiles = language.fit_profiles(learned)
    texts = ["another house on the road", "eine andere strasse mit haus", None, "", "12 34 !?", "THE OTHER WEATHER"]
    found = {row["document"]["doc_id"]: (row["lang"], row["score"]) for row in language.identify(rows(spark, texts), profiles).collect()}
    assert [found[at][0] for at in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= score <= 1 for _, score in found.values())
    assert language.fit_profiles(learned.limit(0)) == {}
    assert {row["lang"] for row in language.identify(rows(spark, texts), {}).collect()} == {"und"}


PAGES = {
    "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>Head &amp; tail</h1><p>One\n two<br>three</p><div class='ad'>Buy</div><p>Four</p></article><footer>c</footer>": "Head & tail\nOne two three\nFour",
    "<body><div id=menu><a>A</a></div><div><p>" + "long text " * 20 + "</p><p>end</p></div><div class='comments'><p>" + "my opinion " * 20 + "</p></div></body>": ("long text " * 20).strip() + "\nend",
    "<article><p>a &lt; b</p><script>if (a</b) '</p>';</script><form><p>mail</p></form><p>c</p></article": "a < b\nc",
    "<div><p>" + "plain text " * 20 + "</p></div><aside><article><p>Teaser</p></article></aside><div><article>Another teaser</article></div>": ("plain text " * 20).strip(),
    "<article><p>Story</p></article><section id='comments'><article><p>I agree</p></article></section>": "Story",
    "<article><p>Story</p></article><div><p>" + "second part " * 20 + "</p></div>": "Story\n" + ("second part " * 20).strip(),
    "<div class='content with-sidebar'><p>" + "plain text " * 20 + "</p></div><div class='sidebar'><p>" + "aside " * 20 + "</p></div>": ("plain text " * 20).strip(),
    "<div class='widget'><div><p>" + "plain text " * 20 + "</p></div></div><p>short</p>": ("plain text " * 20).strip() + "\nshort",
    "<article><header class='entry-header'><h1>Title</h1></header><p>Story</p></article><article class='comment'><p>I agree</p></article>": "Title\nStory",
    "<p>short": "short",
    "<h1>A short title</h1><p>by A. Name</p><p>Monday</p><p>Summary</p><div class=ad>Buy</div><p>" + "long text " * 20 + "</p><div class=ad>Buy</div><p>The end.</p>": "A short title\nby A. Name\nMonday\nSummary\n" + ("long text " * 20).strip() + "\nThe end.",
    "<p>" + "long text " * 20 + "</p><aside>See also</aside><p>The end.</p>": ("long text " * 20).strip() + "\nThe end.",
    "<div>Closed today.</div><div>Back on Monday.</div>": "Closed today.\nBack on Monday.",
    "<div>" + "We keep small files on your device. " * 3 + "</div><article><p>" + "long text " * 60 + "</p></article>": ("long text " * 60).strip(),
    "<main><article><p>" + "long text " * 60 + "</p></article><article><p>" + "I agree. " * 10 + "</p></article></main>": ("long text " * 60).strip(),
    "<main><p>Story</p><p>Its end</p></main><div><a>More</a></div>": "Story\nIts end",
    "": "",
    "<!-- <p>no</p> --><nav>never closed <article><p>yes</p></article>": "yes",
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text_of_a_page(page):
    assert html.main_text(page) == PAGES[page]


def test_text_is_found_without_article_tags(spark):
    """The sums of text lengths find the same text if nothing marks the article."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")).where("html is not null").collect()
    for page in pages:
        plain = re.sub("(</?)article", r"\1div", page["html"])
        assert "<article" not in plain and html.main_text(plain) == html.main_text(page["html"]) != ""


def test_pages_without_html_are_empty(spark):
    found = html.extract_text(rows(spark, [None, "<article>x</article>"]), "text").orderBy("page.doc_id").collect()
    assert [row["text"] for row in found] == ["", "x"]


def cut(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, str]]:
    """Passage removal, word by word."""
    first: dict[tuple, int] = {}
    found = {}
    for number in sorted(texts):
        words, gone = WORD.findall(texts[number] or ""), set()
        for at in range(len(words) - width + 1):
            if first.setdefault(tuple(words[at : at + width]), number) < number:
                gone.update(range(at, at + width))
        found[number] = len(gone), " ".join(word for at, word in enumerate(words) if at not in gone)
    return found


def test_repeated_passages_are_cut(spark):
    texts = made_up(3, 60, 40)
    shared = made_up(4, 1, 20)[0]
    texts = ODD + texts + [f"{text} {shared} {text[:30]}" for text in texts[:30]] + [texts[0]] * 5 + ["so so so so so so so so so"] * 2
    found = passages.remove_repeats(rows(spark, texts), width=5, group_bytes=2000).collect()
    assert {row["document"]["doc_id"]: (row["n_removed"], row["kept_text"]) for row in found} == cut(dict(enumerate(texts)), 5)
    for row in found:
        assert sum(span["end"] - span["start"] for span in row["removed"]) == row["n_removed"]
        assert all(a["end"] < b["start"] for a, b in zip(row["removed"], row["removed"][1:]))


def test_components_of_chains_stars_and_loops(spark):
    links = [(number, number + 1) for number in range(0, 40)] + [(100, number) for number in range(101, 160)] + [(7, 7), (201, 200), (200, 201)]
    found = {row["node"]: row["root"] for row in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}


def classes(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    """Classes and links of near duplicates from all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall(text or "")
        sets.append({tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    owner, links = list(range(len(sets))), Counter()
    for a, left in enumerate(sets):
        for b in range(a):
            if left and len(left & sets[b]) >= 0.8 * len(left | sets[b]):
                links.update((a, b))
                low, high = sorted((owner[a], owner[b]))
                owner = [low if own == high else own for own in owner]
    return {at: (owner[at], links[at]) for at in range(len(sets))}


def test_near_duplicates_equal_all_pairs(spark):
    texts = made_up(5, 40, 60)
    draw = random.Random(6)
    for _ in range(80):  # a large group of near copies, cut into blocks below
        words = texts[0].split()
        words[draw.randrange(60)] = "other"
        texts.append(" ".join(words))
    texts += ODD + [texts[1]] * 6 + [None, "", "a", "b c"]
    found = near_duplicates.similar_documents(rows(spark, texts), block=16).collect()
    assert {row["doc_id"]: (row["class_id"], row["n_links"]) for row in found} == classes(texts)


def test_empty_tables(spark):
    none = rows(spark, ["x"]).limit(0)
    assert subwords.encode(none, subword_model()).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert near_duplicates.similar_documents(none).count() == 0
    assert html.extract_text(none, "text").count() == 0


def test_signatures_share_prefixes_as_often_as_the_texts_are_similar(spark):
    words = [f"w{number}" for number in range(400)]
    other = [*words[:360], *(f"v{number}" for number in range(40))]
    texts = [" ".join(words), " ".join(other)]
    runs, begins = near_duplicates.shingles(pa.array(texts), 5)
    long, short = (near_duplicates.signatures(runs, begins, 2000, length, 8) for length in (8, 3))
    assert (long >> np.uint64(40) == short >> np.uint64(40)).all()
    similarity = 356 / (396 + 40)
    for length in (1, 3, 8):
        shared = np.mean(long[0] >> np.uint64(64 - 8 * length) == long[1] >> np.uint64(64 - 8 * length))
        assert abs(shared - similarity**length) < 0.05
    counts = near_duplicates.shared_prefixes(rows(spark, [*texts, texts[0], None, "a"]), texts[:1], 5, 0.8, 48, 8, 8)
    assert counts.sum() == 1 and counts[8] == 1


def test_prefix_is_shortened_to_the_recall():
    assert near_duplicates.shortened(np.array([0, 0, 1, 9, 90]), 0.99) == 3
    assert near_duplicates.shortened(np.array([0, 0, 1, 9, 90]), 0.9) == 4
    assert near_duplicates.shortened(np.array([5, 0, 0, 0, 0]), 0.9) == 1
    assert near_duplicates.shortened(np.zeros(9, int), 0.9995) == 8
    assert near_duplicates.prefix_length(48, 12, 0.8, 0.9995) == 8
    assert near_duplicates.prefix_length(1, 12, 0.8, 0.999) == 1
