import gzip
import json

from folio.llm.html_text import extract_text, page_text
from folio.llm.warc import derive_records, write_warc

PAGE = """<!DOCTYPE html><head><title>T</title><style>.ad, #x{display:none} p{margin:0}</style><script>"</p>"</script>
<body><h1>Head &amp; more</h1><p>One <b>bold</b>word<p>Two<br>lines<div class="big ad">no</div><!-- no --><div hidden>no</div>
<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul><table><tr><th>Name<th>N<tr><td>Longer name<td>1<tr><td colspan=2>both</table>
<pre>
 kept  as
   is</pre><span style="color:red; display: none">no</span><p>end</body>"""
TEXT = """Head & more

One boldword

Two
lines

- a
- b
  3. x
  4. y

Name        | N
Longer name | 1
both

 kept  as
   is

end"""


def test_layout():
    assert page_text(PAGE) == TEXT


def styled(css, body, attributes=""):
    return page_text(f"<head><style{attributes}>{css}</style></head><body>{body}").split()


def test_styles_that_hide_only_in_some_cases():
    page = "<nav>menu</nav><div class=content>text</div>"
    for css in (
        "@media print{nav,.content{display:none}}", "@media (max-width: 600px){nav{display:none}} .content:hover{display:none}",
        "@media print{@media all{nav{display:none}}} @keyframes x{from{display:none}}", "/* nav{display:none} */ p{content:'}nav{display:none}'}",
        "nav{display:none} @media screen and (min-width: 9em){nav{display:flex}}", "nav{display:none} nav{display:block}",
        "nav{display:none;@media screen{display:block}}",
    ):
        assert styled(css, page) == ["menu", "text"], css
    for css in ("@media screen{nav{display:none}}", "@media print, all{body nav{display:none}}", "nav{display:none!important} nav{display:block}"):
        assert styled(css, page) == ["text"], css
    assert styled("nav{display:none}", page, " media=print") == ["menu", "text"]
    assert page_text(f"<noscript><style>nav{{display:none}}</style></noscript>{page}").split() == ["menu", "text"]


def test_styles_that_show_again():
    tabs = "<div class=tab>shut</div><div class='tab open'>open</div><div class=tab style='display:block'>own</div>"
    assert styled(".tab{display:none} .tab.open{display:block}", tabs) == ["open", "own"]
    assert styled(".tab{display:none;&.open{display:block}}", tabs) == ["open", "own"]
    assert styled("div{display:block} .tab{display:none} .tab:hover{display:block}", tabs) == ["own"]
    assert styled(".hidden{display:none} @media(min-width:9em){.md\\:flex{display:flex}}", "<p class='hidden md:flex'>a<p class=hidden>b") == ["a"]
    assert styled(".a{display:none} [lang=de]{display:block}", "<p class=a>1<p class=a lang=de>2") == ["2"]
    assert styled(".a{display:none} .on .a{display:block}", "<p class=a>1</p><div class=on><p><b class=a>2</b></div>") == ["2"]
    assert styled(".a{visibility:hidden} .b{visibility:visible}", "<div class=a>1<p class=b>2</p>3</div>") == ["2"]
    assert page_text("<style>.a{display:none}</style>x<p class=a>1</p><style>.a{display:block}</style>").split() == ["x", "1"]


def test_formulas_and_drawings():
    formula = "<math><semantics><mfrac><mi>a</mi><mrow><mi>b</mi><mo>+</mo><mn>1</mn></mrow></mfrac><annotation>\\frac</annotation></semantics></math>"
    assert page_text(f"<p>Let {formula} be small.") == "Let a/b+1 be small."
    chart = "<svg><title/><desc>no</desc><defs><text>no</text></defs><path d='M0 0'/><text>Jan</text><text>Feb <tspan x=0>10</tspan></text></svg>"
    assert page_text(f"<p>Sales {chart} rose.<p>end") == "Sales Jan Feb 10 rose.\n\nend"
    assert page_text("a<svg/> b <svg><style/><foreignObject><p>c</p></foreignObject></svg> d").split() == ["a", "b", "c", "d"]


def test_broken_and_extreme_pages():
    assert [page_text(t) for t in (None, "", "a < b", "<", "x<!-- y", "</p></td>z", "<p", "&lt;b&gt;")] == [
        "", "", "a < b", "<", "x", "z", "<p", "<b>"]
    assert page_text("<div>" * 30_000 + "deep") == "deep"
    assert page_text("<ul><li>" * 5_000 + "deep").endswith("deep")
    assert "cell" in page_text("<table><tr><td>" * 500 + "cell")
    assert len(page_text("<p>word " * 50_000).split()) == 50_000
    assert page_text('<a title="odd>text</a> more') == "text more"


def test_table_of_pages(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (1, PAGE, "old"), (2, None, None)], "page_id int, html string, text string")
    assert sorted(tuple(r) for r in extract_text(pages).collect()) == [(1, TEXT), (1, TEXT), (2, "")]
    assert extract_text(pages.limit(0)).count() == 0


def response(body: bytes, http: str = "Content-Type: text/html", kind: str = "response", record_id: str = "<urn:uuid:1>") -> bytes:
    """A made-up archive record."""
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: http://a.example/\r\n"
    head += f"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_archive_records(spark, tmp_dir):
    html = '<title>A  b</title><p>é <a href="/x">link</a>'
    records = [
        response(html.encode()), response(html.encode("latin-1"), "Content-Type: text/html; charset=latin-1"),
        response(gzip.compress(html.encode()), "Content-Type: text/html\r\nContent-Encoding: gzip"),
        response(b"5\r\n<p>on\r\n2\r\ne \r\n0\r\n\r\n", "Content-Type: text/html\r\nTransfer-Encoding: chunked"),
        response(b"%PDF", "Content-Type: application/pdf"), response(b"x", kind="request"), b"", None, b"junk",
    ]
    got = derive_records(spark.createDataFrame([(r, 1) for r in records], "record binary, warc_type int"))
    rows = got.collect()
    assert [r.warc_type for r in rows].count("metadata") == 5
    texts = [r.record.split("\r\n\r\n", 1)[1].removesuffix("\r\n") for r in rows if r.warc_type == "conversion"]
    assert sorted(texts) == ["one", "é link", "é link", "é link"]
    assert {(r.refers_to, r.target_uri, r.payload_digest) for r in rows} == {("<urn:uuid:1>", "http://a.example/", "sha1:ABC")}
    about = json.loads(next(r for r in rows if r.warc_type == "metadata").record.split("\r\n\r\n", 1)[1])
    assert about["title"] == "A b" and about["links"] == ["/x"] and ["WARC-Payload-Digest", "sha1:ABC"] in about["source"]

    write_warc(got.coalesce(1), f"{tmp_dir}/text", "conversion")
    import glob

    data = gzip.open(glob.glob(f"{tmp_dir}/text/*.gz")[0]).read()
    for _ in range(4):  # read by the lengths alone
        head, _, rest = data.partition(b"\r\n\r\n")
        length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert head.startswith(b"WARC/1.0\r\n") and rest[length:length + 4] == b"\r\n\r\n"
        data = rest[length + 4:]
    assert data == b""
