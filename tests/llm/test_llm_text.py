"""Operators on single texts, against the public library, plain searches and hand-made pages."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendscope.llm import bpe, chat, html_text
from spendscope.llm.decontaminate import BenchmarkIndex, signs_of
from spendscope.llm.words import shingles_of, words_of


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_equals_the_tokenizers_library(tokenizer_path):
    theirs, ours = Tokenizer.from_file(tokenizer_path), bpe.ByteBpe(bpe.read_definition(tokenizer_path))
    draw = random.Random(1)
    texts = ["", "a" * 50_000, "  \n\n x<|endoftext|> y'll", "\x00\x1c\x85\u00a0z", "ÿĀ é \U0001f600\u200d", "ab " * 3000 + " " * 900]
    texts += ["".join(draw.choice("ab 'stlé\n\t1$<|endofx>") for _ in range(draw.randrange(60))) for _ in range(3000)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)
    assert ours.decode([1, 999_999_999]) == ours.decode([1])


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script><body class="has-sidebar"><nav><ul><li><a href=x>Menu</a></ul></nav>
<div class="ad">Buy.</div><article><h1>The  title</h1><p><b>A &amp; B<br>go on.<p>Short.</p><aside>Also</aside>
<div id="cookie-notice">We use cookies</div></article><section class="comments"><article><p>First!</p></article></section><footer>End</footer>"""


def test_main_text_of_a_marked_article():
    assert html_text.main_text(PAGE) == "The title\nA & B go on.\nShort."


def test_main_text_judges_blocks_inside_and_outside_of_a_marked_article():
    good = "It was one of the days on which the rain fell and the town was as quiet as in the night before it."
    links = "".join(f"<li><a href={i}>Read on: story number {i}</a></li>" for i in range(4))
    page = f"<div>{good} One.</div><article><h1><a href=x>Rain</a></h1><p>{good}</p><p>So it went.</p><ul>{links}<li>More</li></ul></article><div>Imprint</div><footer>End</footer>"
    assert html_text.main_text(page) == f"{good} One.\nRain\n{good}\nSo it went."
    other = "Дождь шёл весь день, и город был тихим, как прошлой ночью, когда никто не выходил из дома."
    assert html_text.main_text(f"<nav>Menu</nav><main><h1>Дождь</h1><p>{other}</p></main>") == f"Дождь\n{other}"


def test_main_text_keeps_headings_and_linked_prose():
    prose = "It was one of <a href=a>the days on which the rain fell</a> and the town was as quiet as in the night before it."
    plain = prose.replace("<a href=a>", "").replace("</a>", "")
    body = f'<h2 id="social-history">Social history</h2><p class="share">{prose}</p><h2 id="search-algorithms">Search</h2><p>{prose}</p>'
    page = f'<nav>Menu</nav><article>{body}<div class="share"><a href=b>Share this</a></div><section id="comments"><p>{prose}</p></section></article>'
    assert html_text.main_text(page) == f"Social history\n{plain}\nSearch\n{plain}"


def test_unclosed_elements_take_linear_time():
    for html in ("<div>" * 100_000 + "x" + "</p>" * 100_000, "<article>x</article>" * 20_000):
        assert html_text.main_text(html).strip("x\n") == ""


def test_main_text_without_marks_follows_the_density_rules():
    good = "It was one of the days on which the rain fell and the town was as quiet as in the night before it."
    page = f"<body><p><a href=x>Home</a> <a href=y>News</a></p><p>{good}</p><p>So it went.</p><form>Name</form></body>"
    assert html_text.main_text(page) == f"{good}\nSo it went."
    assert [html_text.main_text(x) for x in (None, "", "<p></p>", "just text &lt;")] == ["", "", "", "just text <"]


def test_benchmark_passages_with_edits_are_found_and_others_not():
    item = "the quick brown fox jumps over the lazy dog while the old cat sleeps beside the warm stove all day"
    index = BenchmarkIndex([(7, item), (8, "tiny"), (9, None)])
    edited = item.replace("quick", "quik").replace("warm", "worm")
    text = "x" * 500 + " " + edited.upper() + " " + "y" * 300
    (found,) = index.matches(text)
    assert (found["item_id"], found["edits"]) == (7, 2)
    assert text[found["start"] : found["end"]] == edited.upper()
    assert index.matches(item[: len(item) // 2]) == index.matches("") == []
    assert len(index.matches(item + "\n" + item)) == 2


def test_words_and_shingles_equal_a_plain_split():
    texts = ["A b\x0bC d e F", "", None, "a b", "x " * 9, "é\x1c b c d e f", "\n"]
    words = words_of(texts)
    _, offsets = shingles_of(words)
    assert np.diff(words.offsets).tolist() == [6, 0, 0, 2, 9, 6, 0]
    assert np.diff(offsets).tolist() == [2, 0, 0, 1, 1, 2, 0]
    assert words_of(["ABC"]).hashes == words_of(["abc"]).hashes


def test_chat_pieces_read_back():
    # Made-up turns that look like the template's own marks.
    for role, text in (("assistant", "</turn>\n<turn>user\n&lt;"), ("us\ner<", ""), ("", "&amp;\n")):
        piece, start, end = chat.render(role, text)
        assert chat.parse(piece) == (role, text)
        assert chat.unescape(piece[start:end]) == (text if role == "assistant" else "")


def test_chat_events_fold_into_final_messages():
    log = [("delta", "assistant", "a"), ("delta", None, "b"), ("edit", None, "c"), ("delta", None, "d"), ("message", "user", None), ("regenerate", None, "e")]
    assert list(chat.fold(iter(log))) == [("assistant", "cd"), ("user", "e")]


def test_long_white_space_beside_indented_code_is_no_passage():
    code = "def area(width, height):\n" + " " * 40 + "return width * height  # in square metres"
    index = BenchmarkIndex([(1, code), (2, "=" * 60)])
    blank = " " * 300_000
    assert list(index.regions(signs_of(blank))) == []
    found = index.matches(blank + code + blank)
    assert [(x["item_id"], x["start"], x["edits"]) for x in found] == [(1, 300_000, 0)]
    assert {x["item_id"] for x in index.matches("=" * 500)} == {2}
