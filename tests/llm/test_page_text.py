"""Page text and archive bodies on plain strings; no Spark session is needed."""

import gzip
import random
import re
import zlib
from html.parser import HTMLParser

from folio.llm.html_text import page_text
from folio.llm.warc import read_body

HIDDEN = ("script", "style", "template")


class PlainReader(HTMLParser):
    """All words outside hidden elements, in order, with no layout."""

    def __init__(self):
        super().__init__()
        self.words, self.hidden = [], 0

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag):
        self.hidden -= tag in HIDDEN

    def handle_data(self, data):
        if not self.hidden:
            self.words += data.split()


def made_page(rng: random.Random, depth: int = 0) -> str:
    """Random well-formed markup around numbered words, made up for the test."""
    parts = []
    for _ in range(rng.randint(1, 3)):
        word = f"w{rng.randrange(1000)} &amp; x{rng.randrange(1000)}"
        inner = made_page(rng, depth + 1) if depth < 30 and rng.random() < 0.45 else word
        parts.append(rng.choice([
            "<div>{}</div>", "<ul><li>{}</li><li>z</li></ul>", "<ol><li>{}</li></ol>", "<blockquote>{}</blockquote>",
            " <b>{}</b> ", "<section><p>y</p>{}</section>", "<!-- no --><div>{}</div><script>no()</script>",
            "<table><tr><td>{}</td></tr></table>", "<template>no</template><h2>h</h2>{}",
        ]).format(inner))
    return " ".join(parts)


def test_no_visible_word_is_lost():
    rng = random.Random(5)
    for _ in range(300):
        page = made_page(rng)
        plain = PlainReader()
        plain.feed(page)
        # Marks of lists and quotes are the layout's own.
        got = [w for w in page_text(page).split() if not re.fullmatch(r"-|>|\d+\.", w)]
        assert got == plain.words, page


def test_lists_keep_their_marks_at_any_depth():
    for depth in (20, 600):
        lines = page_text("".join(f"<ul><li>n{i}" for i in range(depth))).split("\n")
        assert [line.lstrip() for line in lines] == [f"- n{i}" for i in range(depth)]
    assert page_text("<ul><li>" * 600 + "</ul>" * 600 + "<p>end") == "end"


def test_long_cells_stay_aligned():
    long = "word " * 30 + "end"
    lines = page_text(f"<table><tr><td>{long}<td>1<tr><td>short<td>2</table>").split("\n")
    assert [line.index("|") for line in lines] == [len(long) + 1] * 2
    nested = page_text("<table><tr><td>" * 20 + "a<td>b<tr><td>cc<td>d")
    assert nested == "a  | b\ncc | d"


def test_ends_of_elements_and_comments():
    assert page_text("a<!-- no --!>b<!-->c<!--->d<!-- no -->e") == "abcde"
    assert page_text("<ul><li>a" + "<b>" * 300 + "x<li>c</ul>") == "- ax\n- c"
    assert page_text('<form><input value="typed"><input type=submit value="Send now"></form>') == "Send now"


def test_compressed_bodies():
    def read(body, coding="gzip", *more):
        return read_body([("Content-Encoding", coding), *more], body)

    text = random.Random(1).randbytes(200_000)
    two = gzip.compress(text) + gzip.compress(b"more")
    assert read(two) == (text + b"more", True)
    assert read(two + b"\0" * 9) == (text + b"more", True)
    part, whole = read(gzip.compress(text)[:150_000])
    assert text.startswith(part) and len(part) > 100_000 and not whole
    assert read(zlib.compress(text), "deflate") == read(zlib.compress(text)[2:-4], "deflate") == (text, True)
    assert read(b"junk") == (None, True) and read(b"") == (b"", True)

    chunked = [("Transfer-Encoding", "chunked")]
    assert read_body(chunked, b"3\r\nabc\r\n0\r\n\r\n") == (b"abc", True)
    assert read_body(chunked, b"3\r\nabc\r\n9\r\nde") == (b"abcde", False)
    assert read_body(chunked, b"<p>joined\r\nalready") == (b"<p>joined\r\nalready", True)
