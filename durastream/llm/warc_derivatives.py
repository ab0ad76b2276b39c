"""Metadata and plain-text records derived from archived web responses.

Each response record gives a ``metadata`` record (its HTTP headers, title and links as JSON) and a ``conversion``
record (its text).  Both refer to the response by its record id and carry its address, date and digests, so that any
derived line can be traced to the bytes it came from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_LINK = re.compile(r"""<a\s[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
#: What is not shown as text: comments, declarations and these elements with all they hold.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|svg|select|textarea)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_INLINE = re.compile(r"</?(?:a|abbr|b|bdi|bdo|big|cite|code|del|dfn|em|font|i|ins|kbd|mark|q|s|small|span|strong|sub|sup|time|tt|u|var|wbr)(?:\s[^>]*)?/?>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_FIELDS = ("record_id", "record_type", "content_type", "block", "block_digest", "payload_digest")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_message(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """The status line, headers and body of an HTTP response.  A block without an empty line is all headers."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]
    return status, headers, body


def plain_text(page: str) -> str:
    """All shown text of a page, menus included, with a line for each block."""
    text = html.unescape(_TAG.sub("\n", _INLINE.sub("", _HIDDEN.sub("", page).replace("\n", " "))))
    return "\n".join([" ".join(words) for line in text.split("\n") if (words := line.split())])


def derived(record_id: str | None, block: bytes | None) -> list[tuple[str, ...]]:
    """The metadata and the conversion record of one response, as values of ``_FIELDS``."""
    status, headers, body = http_message(block or b"")
    content_type = next((value for name, value in headers if name.lower() == "content-type"), "")
    charset = _CHARSET.search(content_type)
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a made-up character set
        text = body.decode("utf-8", "replace")
    is_html = "html" in content_type.lower()
    plain = plain_text(text) if is_html else text if content_type.lower().startswith("text/") else ""
    title = _TITLE.search(text) if is_html else None
    links = [html.unescape("".join(found)) for found in _LINK.findall(text)] if is_html else []
    about = {"status": status, "headers": headers, "title": " ".join(html.unescape(title[1]).split()) if title else "", "links": links}
    payload = digest(body)
    records = (("metadata", "application/json", json.dumps(about, ensure_ascii=False)), ("conversion", "text/plain; charset=utf-8", plain))
    name = lambda kind: f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}#{kind}')}"
    return [(name(kind), kind, form, content, digest(content.encode("utf-8", "replace")), payload) for kind, form, content in records]


def derivatives(responses: DataFrame, *keep: str) -> DataFrame:
    """Two rows per response record: its columns ``keep``, then the derived record.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``headers`` (a map of the record's own WARC headers) and ``block`` (the HTTP
    message as bytes).  The result has ``record_id``, ``record_type``, ``refers_to``, ``target_uri``, ``date``, ``content_type``, ``source_headers``,
    ``payload_digest`` (of the source), ``block_digest``, ``content_length`` and ``block``.  A null block is an empty message.  Repeated responses give
    equal records.  Text is made of HTML and text responses; others get an empty conversion.
    """

    def derive(ids: pa.Array, blocks: pa.Array) -> pa.Array:
        rows = [derived(record_id, block) for record_id, block in zip(ids.to_pylist(), blocks.to_pylist(), strict=True)]
        columns = zip(*(record for row in rows for record in row), strict=True) if rows else [[]] * len(_FIELDS)
        records = pa.StructArray.from_arrays([pa.array(values, pa.string()) for values in columns], names=list(_FIELDS))
        return pa.ListArray.from_arrays(pa.array(range(0, 2 * len(rows) + 1, 2), pa.int32()), records)

    kind = "array<struct<" + ",".join(f"{name}:string" for name in _FIELDS) + ">>"
    made = F.arrow_udf(derive, kind, F.ArrowUDFType.SCALAR).asNondeterministic()(F.col("record_id"), F.col("block"))
    rows = responses.select(*keep, F.col("record_id").alias("refers_to"), "target_uri", "date", F.col("headers").alias("source_headers"), F.explode(made).alias("made"))
    return rows.select(*keep, "made.*", "refers_to", "target_uri", "date", "source_headers", F.octet_length("made.block").cast("long").alias("content_length"))


def record_text(records: DataFrame) -> DataFrame:
    """Derived records with ``record``: the WARC record as text, ready to be written one after another.

    The source record's own WARC headers follow the record's, their names led by ``Source-``, as they would contradict them otherwise.
    """
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    fields = {
        "WARC-Type": "record_type",
        "WARC-Record-ID": "record_id",
        "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri",
        "WARC-Date": "date",
        "WARC-Block-Digest": "block_digest",
        "WARC-Payload-Digest": "payload_digest",
        "Content-Type": "content_type",
        "Content-Length": "content_length",
    }
    ids = {"record_id", "refers_to"}
    value = lambda column: F.concat(F.lit("<"), F.col(column), F.lit(">")) if column in ids else F.col(column)
    head = [F.coalesce(line(name, value(column)), F.lit("")) for name, column in fields.items()]
    one_line = lambda header: F.regexp_replace(F.coalesce(header, F.lit("")), r"[\r\n]+", " ")
    headers = F.transform(F.map_entries("source_headers"), lambda e: F.concat(F.lit("Source-"), one_line(e["key"]), F.lit(": "), one_line(e["value"]), F.lit("\r\n")))
    head.append(F.coalesce(F.array_join(headers, ""), F.lit("")))
    return records.withColumn("record", F.concat(F.lit("WARC/1.1\r\n"), *head, F.lit("\r\n"), "block", F.lit("\r\n\r\n")))
