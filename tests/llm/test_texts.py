"""Text operators against plain Python versions, on small texts made up for the tests."""

import hashlib
import os
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from durastream.llm import bpe, html_text, phrase_index, quality_rules, texts as tx, token_counts, warc_derivatives

TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c a b c x\n\na b c a b c x\n \nÉté déjà vu, été déjà vu!",
    "The cat sat on the mat. The cat sat on the mat.\nSame line\nSame line\nsame line",
    "tabs\tand\vvertical  double hard 　wide space it's I'LL 'tis",
    "ΣΑΣ İstanbul ŉ ﬁ é Å 𝔘𝔫 😀😀 ½ १२३ 中文字符 ไทย # * | <b> & %",
    "before <|endoftext|> after<|startoftext|>x <|endoftext",
    "word " * 3000 + "x" * 4000,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n % 9 if n else None, text) for n, text in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def definition(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def counts(text: str) -> tuple[int, ...]:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + shift for i, window in enumerate(windows) if often[window] > 1 for shift in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(documents):
    rows = documents.select("text", quality_rules.text_counts(F.col("text")).alias("c")).select("text", "c.*").collect()
    assert len(rows) == 2 * len(TEXTS)
    for text, *found in rows:
        assert tuple(found) == counts(text or ""), text


def test_bad_host_is_rejected_and_small_host_is_shrunk(spark):
    good, bad = " ".join(f"word{n}" for n in range(60)), "too short"
    rows = [(h, "bad", bad) for h in range(95)] + [(h, "bad", good) for h in range(5)] + [(h, "good", good) for h in range(100)]
    rows += [(1, "tiny", bad), (2, "tiny", good), (3, None, good), (4, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {(r.source, r.doc_id) for r in quality_rules.judge(frame).where("kept").collect()}
    assert kept == {("good", h) for h in range(100)} | {("tiny", 2), (None, 3)}
    clashing = frame.withColumn("counts", F.lit(1)).withColumn("host", F.lit(2))
    again = quality_rules.keep_good(clashing)
    assert again.columns == clashing.columns
    assert {(r.source, r.doc_id) for r in again.collect()} == kept
    assert quality_rules.judge(frame.limit(0)).count() == 0


@pytest.mark.parametrize("slop", [0, 2])
def test_phrases(spark, documents, slop):
    items = spark.createDataFrame(
        [(1, "The CAT sat on the mat"), (2, "c a b"), (3, "déjà vu été"), (None, "same line"), (5, "not there at all"), (6, None), (7, "cat on the")], "item_id long, text string"
    )
    found = phrase_index.search(phrase_index.build_index(documents), items, window=3, slop=slop).collect()
    assert len(found) == 2 * len(TEXTS)
    low = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    want = Counter()
    for text in TEXTS * 2:
        words, hits = low(text), set()
        for item, phrase in ((i.item_id, low(i.text)) for i in items.collect()):
            for window in {tuple(phrase[i : i + 3]) for i in range(max(1, len(phrase) - 2))} if phrase else ():
                for start in range(len(words) - len(window) + 1):
                    if tuple(words[start : start + len(window)]) == window:
                        hits |= {(item, start + i) for i in range(len(window))}
        want[len(words), frozenset(hits)] += 1
    got = Counter()
    for row in found:
        got[row.n_words, frozenset((int(m.item) if m.item else None, p) for m in row.matches for p in range(m.start, m.end))] += 1
    if slop == 0:
        assert got == want
    else:  # words may stand up to two places off: all exact matches, and "cat (sat) on the"
        assert any(item == 7 for _, hits in got for item, _ in hits)
        assert sum(bool(h) for _, h in got.elements()) >= sum(bool(h) for _, h in want.elements())


def test_hit_words_counts_overlaps_once(spark):
    frame = spark.sql("select array(struct(5 as start, 9 as end), struct(0 as start, 3 as end), struct(2 as start, 6 as end), struct(7 as start, 8 as end)) as m")
    assert frame.select(phrase_index.hit_words(F.col("m"))).first()[0] == 9


def test_token_counts_equal_the_library(documents):
    source = definition("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(source)
    for row in documents.select("text", token_counts.token_counts(F.col("text"), source).alias("c")).collect():
        text = row.text or ""
        assert (row.c.n_bytes, row.c.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)), text


def test_token_ids_equal_the_library(documents):
    source = definition("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(source)
    for row in documents.select("text", bpe.encoded(F.col("text"), source, ids=True).alias("c")).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.c.ids == ids, row.text
        assert row.c.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert row.c.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_encoded_rows_keep_other_columns(documents):
    source = definition("word_bpe_49k.json")
    rows = documents.select(F.monotonically_increasing_id().alias("n"), "text")
    one_by_one = rows.select("n", bpe.encoded(F.col("text"), source, ids=True).alias("c")).select("n", "c.*")
    found = bpe.encoded_rows(rows, source)
    assert found.columns == one_by_one.columns
    assert sorted(found.collect()) == sorted(one_by_one.collect())


def test_results_of_a_slice_do_not_wait_for_the_batch():
    read = []

    def work(part):
        read.extend(part.to_pylist())
        return {"n": [len(text) for text in part.to_pylist()]}

    results = tx.worked(pa.array(["one", "two", "three"]), work, {"n": "long"}, max_bytes=6)
    assert next(results).to_pylist() == [{"n": 3}, {"n": 3}]
    assert read == ["one", "two"]


PAGES = {
    None: "",
    "": "",
    "plain &lt; text": "plain < text",
    "<script>var x = '<p>no</p>'</script>": "",
    "<p>One</p><script>for(i=0;i<n;i++)f(i);</script><p>two</p><script>s='<!--'</SCRIPT ><p>three</p><style>a{}</styles></style><p>four": "One two three four",
    "<div class='layout has-sidebar'><article><p>Some text.</p></article><div class=sidebar>aside</div></div>": "Some text.",
    "<div class='content menu-left'><div class=menu><a href=1>a</a></div><article><p>Some text.</p></article></div>": "Some text.",
    "<div id=promo-page><p>A long text, a really long text.</p><p>More of it here.</p></div><div class=promo>buy</div>": "A long text, a really long text. More of it here.",
    "<article><p>Short.</p></article><div class=ad>An advert may be longer than the text.</div>": "Short.",
    "<article><p>A text of some length.</p></article><div class=related><article><p>Another text.</p></article></div>": "A text of some length.",
    "<body><nav><a href=1>Home</a></nav><article><h1>Head</h1><p><b>Bo</b>ld&nbsp;one<br>two<p>three</article><footer>foot</footer>": "Head Bold one two three",
    "<header><h1>Site</h1></header><div id='sidebar'>side bar text</div><main><article><header><h1>Head</h1></header><p>One <a href=x>link</a>ed.</p>"
    "<div class='ad-box'>buy</div><form>mail</form><section class='comments'><p>nice post, very nice post</p></section></article></main><div class='cookie-notice'>ok</div>": "Head One linked.",
    "<div class=wrap><div class=menu><a href=1>a</a></div><div class=text><h2>Title</h2><p>A long text, a really long text.</p><p>More of it here.</p></div></div>": "Title A long text, a really long text. More of it here.",
}


PARAGRAPHS = [f"Paragraph {n} of the article has some more words than a teaser, and no links." for n in range(6)]
ARTICLE = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
TEASER = "<article><h3>Other news</h3><p>Read on.</p></article>"
PAGES |= {
    f"<body><div><a href=1>Home</a></div><div>{ARTICLE}</div></body>": " ".join(PARAGRAPHS),
    f"<body><div>{ARTICLE}</div>{TEASER}</body>": " ".join(PARAGRAPHS),
    f"<body><div>{TEASER}<div>{ARTICLE}</div></div></body>": " ".join(PARAGRAPHS),
    f"<body><div><section>{ARTICLE}</section><section><p>The end.</p></section></div>{TEASER}</body>": " ".join([*PARAGRAPHS, "The end."]),
}


def test_main_text(spark):
    frame = spark.createDataFrame([(page,) for page in PAGES], "html string")
    for page, text in frame.select("html", html_text.main_texts(F.col("html"))).collect():
        assert text == PAGES[page], page


def test_derived_records_refer_to_their_response(spark):
    body = "<title>A &amp; b</title><a href='/x'>li<b>nk</b></a><p>Text</p><script>no</script>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=nonsense\r\n\r\n" + body.encode()
    rows = [("urn:1", "http://a/", "2026-01-01T00:00:00Z", {"WARC-Type": "response"}, block), (None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, headers map<string,string>, block binary")
    records = warc_derivatives.record_text(warc_derivatives.derivatives(responses)).collect()
    assert len(records) == 4
    text = next(r for r in records if r.refers_to and r.record_type == "conversion")
    about = next(r for r in records if r.refers_to and r.record_type == "metadata")
    assert text.block == "link\nText" and text.source_headers == {"WARC-Type": "response"}
    assert '"title": "A & b"' in about.block and '"links": ["/x"]' in about.block
    assert text.payload_digest == about.payload_digest == warc_derivatives.digest(body.encode())
    assert text.block_digest == warc_derivatives.digest(text.block.encode())
    for record in (text, about):
        head = record.record.split("\r\n\r\n")[0].split("\r\n")
        assert f"WARC-Payload-Digest: {record.payload_digest}" in head and "Source-WARC-Type: response" in head
    assert "WARC-Refers-To: <urn:1>\r\n" in text.record and text.record.endswith("\r\n\r\nlink\nText\r\n\r\n")


def test_elements_without_a_closing_tag_leave_the_article(spark):
    """Made-up pages whose hidden elements are unclosed, closed in themselves, or followed by a second one."""
    article = "<article><p>" + "The river rose again last night. " * 9 + "</p></article>"
    text = " ".join(["The river rose again last night."] * 9)
    whole = ["<iframe src='x'/>{}", "<object data=x />{}<object></object>", "<button>{}<button>Send</button>", "<nav><select><option>a</nav>{}", "<svg/>{}", "<canvas>{}", "<script>var a='<button>';</script>{}"]
    for page in whole:
        assert text in html_text.main_text(f"<html><body>{page.format(article)}</body></html>"), page
    assert html_text.main_text(f"<body><button>Send</button><select><option>Red</select>{article}<style>p {{}}") == text
    assert html_text.main_text(f"<body><script>open {article}") == ""


def test_a_saved_index_is_read_in_parts_of_few_segments(spark):
    texts = spark.range(12, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), 1_000_000).alias("text"))
    index = phrase_index.saved_index(texts)
    (path,) = index.inputFiles()
    data = pq.ParquetFile(path.removeprefix("file:"))
    assert data.metadata.num_rows == 12
    assert max(data.metadata.row_group(i).num_rows for i in range(data.num_row_groups)) < 12
