"""Derived records for web archives.

From every response record, a metadata record is made with facts about the
response and, if it holds text, a conversion record with its plain text. Both
refer to the response by its identifier, so that the archive stays linked.
"""

from __future__ import annotations

import base64
import hashlib
import html
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

VERSION = "WARC/1.1"

#: Headers of the source record that derived records keep, beside the reference to it.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address")

#: Derived records leave a task in batches of about this many bytes.
BATCH_BYTES = 8_000_000

SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, "
    "source_digest string, block_digest string, text string, record binary"
)

# Elements whose content is never shown, and elements that start a line of their own.
_UNSEEN = {"script", "style", "template", "noscript", "noframes"}
_BLOCKS = set("p div br li ul ol tr table h1 h2 h3 h4 h5 h6 section article header footer nav main aside pre blockquote hr form dd dt".split())
_OF_HEAD = {"html", "head", "meta", "link", "base", "basefont", "bgsound", "title"} | _UNSEEN

_MARK = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][a-zA-Z0-9:-]*))")
_TITLE_END = re.compile(r"</title\s*>|</?head\b|<body\b|<title\b", re.IGNORECASE)
_HREF = re.compile(r"\shref\s*=", re.IGNORECASE)
_UNSEEN_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in _UNSEEN} | {"!--": re.compile("-->")}
_UNSEEN_END_IN_HEAD = {name: re.compile(rf"{end.pattern}|(?=</head\s*>)", re.IGNORECASE) for name, end in _UNSEEN_END.items()}
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)


def digest(payload: bytes) -> str:
    """The labelled Base32 SHA-1 that archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialise(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A record: version, headers with the length of the block, the block."""
    lines = [VERSION, *(f"{k}: {v}" for k, v in headers), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Inflated(io.RawIOBase):
    """The content of a gzip file, member after member, up to where it is cut or damaged."""

    def __init__(self, packed: bytes):
        self.source, self.pending, self.member = io.BytesIO(packed), b"", zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            if self.member.eof:
                self.pending, self.member = self.member.unused_data, zlib.decompressobj(31)
            data = self.pending or self.source.read(1 << 16)
            try:
                piece = self.member.decompress(data, len(buffer))
            except zlib.error:
                return 0
            self.pending = self.member.unconsumed_tail
            if piece or not data:
                buffer[: len(piece)] = piece
                return len(piece)


def _fields(lines: list[str]) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with a blank continues the one before."""
    found, name = {}, ""
    for line in lines:
        if line[:1] in (" ", "\t"):
            if name:
                found[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of every record of a plain or gzipped archive.

    Of a file that is cut short, the last block may be shorter than its
    Content-Length; a record whose headers are incomplete is left out.
    """
    stream = io.BufferedReader(_Inflated(archive), 1 << 18) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = []
        while (line := stream.readline()).strip():
            head.append(line.decode("utf-8", "replace").rstrip("\r\n"))
        if line.endswith(b"\n"):
            headers = _fields(head)
            length = headers.get("content-length", "")
            yield headers, stream.read(int(length)) if re.fullmatch("[0-9]{1,18}", length) else b""


def _unchunked(body: bytes) -> bytes:
    """The body without the sizes of its chunks; one that isn't chunked after all stays as it is."""
    out, at = [], 0
    while (end := body.find(b"\n", at)) >= 0:
        size = re.match(rb"\s*([0-9a-fA-F]{1,15})\s*(?:;|$)", body[at : min(end, at + 200)])
        if not size:
            return b"".join(out) if out else body
        n = int(size[1], 16)
        if not n:
            break
        out.append(body[end + 1 : end + 1 + n])
        at = end + 1 + n + (2 if body[end + 1 + n : end + 3 + n] == b"\r\n" else 1)
    return b"".join(out) if out or end >= 0 else body


def _decoded(payload: bytes, coding: str) -> bytes | None:
    """The payload without its content coding, up to where it is cut; None for a coding that is not known."""
    for name in reversed([c.strip().lower() for c in coding.split(",")]):
        if name in ("gzip", "x-gzip"):
            if payload[:2] == b"\x1f\x8b":  # some servers name a coding that they did not apply
                payload = io.BufferedReader(_Inflated(payload), 1 << 18).read()
        elif name == "deflate":
            for bits in (15, -15):  # with the zlib header, as the standard says, or without
                try:
                    payload = zlib.decompressobj(bits).decompress(payload)
                    break
                except zlib.error:
                    pass
        elif name not in ("", "identity"):
            return None
    return payload


def read_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name, and payload of an HTTP response, chunks joined."""
    head = re.search(rb"\r?\n\r?\n", block)
    status, *lines = (block[: head.start()] if head else block).decode("latin-1").splitlines() or [""]
    http, body = _fields(lines), block[head.end() :] if head else b""
    return status, http, _unchunked(body) if "chunked" in http.get("transfer-encoding", "").lower() else body


def read_text(content: bytes, content_type: str) -> str:
    """Decode by the charset of the header, else of the page itself, else as UTF-8 or, if it isn't that, Windows-1252."""
    named = _CHARSET.search(content_type) or _CHARSET.search(content[:1024].decode("latin-1"))
    charset = named[1].lower() if named else "utf-8"
    if charset in ("iso-8859-1", "latin-1", "latin1", "us-ascii"):  # browsers read these as their superset
        charset = "windows-1252"
    try:
        return content.decode(charset, "replace" if named else "strict")
    except (LookupError, ValueError):  # an encoding that does not exist, or not UTF-8
        return content.decode("utf-8" if named else "windows-1252", "replace")


def _unescape(text: str) -> str:
    """Character references resolved; numbers of any length are read, as those past Unicode are."""
    return html.unescape(re.sub(r"(?<=&#)\d{10,}", lambda m: m[0].lstrip("0")[:8] or "0", text))


def read_page(markup: str) -> tuple[str, int, str]:
    """Title, number of links and visible text of a page, in one pass over its marks.

    The text has one line per block element, or per line of preformatted text,
    and single blanks. An element that
    is never shown runs to its end tag or, inside the head, at most to the end
    of the head; a title without an end tag ends at the next tag.
    """
    out, at, title, links, in_head, in_pre = [], 0, None, 0, False, False
    while mark := _MARK.search(markup, at):
        text = markup[at : mark.start()]
        out.append(text if in_pre else text.replace("\n", " "))
        comment, closing, name = mark.groups()
        name = comment or (name or "").lower()
        in_head = in_head and not text.strip() and (not name or name == "!--" or name in _OF_HEAD)
        at = mark.end() if comment else markup.find(">", mark.end()) + 1
        if not at:  # no tag ends after this one, so all that is left is text
            at = mark.start()
            break
        if name == "head":
            in_head = not closing
        elif name == "title" and not closing:
            end = _TITLE_END.search(markup, at)
            stop = end.start() if end and end[0].lower().startswith("</title") else markup.find("<", at)
            stop = len(markup) if stop < 0 else stop
            title = markup[at:stop] if title is None else title
            at = stop
        elif name in _UNSEEN_END and not closing:
            end = (_UNSEEN_END_IN_HEAD if in_head else _UNSEEN_END)[name].search(markup, at)
            out.append(" ")
            at = end.end() if end else len(markup)
        elif name == "a" and not closing:
            links += bool(_HREF.search(markup, mark.end(), at))
        elif name == "pre":
            in_pre = not closing
        if name in _BLOCKS:
            out.append("\n")
    out.append(markup[at:] if in_pre else markup[at:].replace("\n", " "))
    lines = (" ".join(line.split()) for line in _unescape("".join(out)).split("\n"))
    return " ".join(_unescape(title or "").split()), links, "\n".join(line for line in lines if line)


def _record_id(kind: str, source: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"


def derive(headers: dict[str, str], block: bytes) -> list[dict]:
    """The metadata and, if it holds text, the conversion record of one response; none for other records.

    Identifiers follow from the source's, so a repeated run gives the same records.
    """
    if headers.get("warc-type", "").lower() != "response":
        return []
    source = headers.get("warc-record-id", "")
    status, http, payload = read_response(block)
    kind = http.get("content-type", "")
    media = kind.split(";")[0].strip().lower()
    is_page = media in ("text/html", "application/xhtml+xml") or (not media and payload[:200].lstrip()[:1] == b"<")
    content = _decoded(payload, http.get("content-encoding", "")) if is_page or media.startswith("text/") else None
    facts = {"http-status": status, "content-type": kind, "source-payload-digest": headers.get("warc-payload-digest") or digest(payload)}
    if headers.get("content-length", "") != str(len(block)):
        facts["source-truncated"] = "unspecified"
    blocks = {}
    if content is not None:
        text = read_text(content, kind)
        if is_page:
            facts["title"], links, text = read_page(text)
            facts["outlinks"] = str(links)
        blocks["conversion"] = ("text/plain; charset=utf-8", text.encode("utf-8", "replace"))
    fields = "".join(f"{k}: {v}\r\n" for k, v in facts.items())
    blocks = {"metadata": ("application/warc-fields", fields.encode("utf-8", "replace"))} | blocks
    out = []
    for kind, (content_type, content) in blocks.items():
        linked = [("WARC-Type", kind), ("WARC-Record-ID", _record_id(kind, source)), ("WARC-Refers-To", source)]
        linked += [(k, headers[k.lower()]) for k in KEPT_HEADERS if k.lower() in headers]
        linked += [("WARC-Block-Digest", digest(content)), ("Content-Type", content_type)]
        out.append(
            {
                "record_type": kind, "record_id": linked[1][1], "refers_to": source, "target_uri": headers.get("warc-target-uri"),
                "source_digest": facts["source-payload-digest"], "block_digest": digest(content), "text": content.decode(), "record": serialise(linked, content),
            }
        )
    return out


def derive_records(archives: DataFrame, content_col: str = "content") -> DataFrame:
    """The derived records of every response in a column of archive files, or of single records.

    Each row holds the parts of one derived record and, in ``record``, its
    bytes, ready to be appended to an archive file. Responses of other types
    than text, such as pictures, give metadata only; so do those in a content
    coding other than gzip and deflate. Null and empty files, and records of
    other types, give none; a response without a body gives an empty
    conversion. A file that is cut short gives what is left of it, and the
    metadata of its last response says that it is truncated. Repeated responses
    give repeated records. Records are read one at a time, so that a long file
    needs no more memory than its own bytes and its largest record. Other
    columns of ``archives`` are ignored.
    """
    arrow = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                for headers, block in read_records(content.as_py()):
                    for row in derive(headers, block):
                        rows.append(row)
                        size += len(row["record"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return archives.select(F.col(content_col).alias("content")).dropna().mapInArrow(run, SCHEMA)


def response_record(record_id: str, uri: str, date: str, body: bytes) -> bytes:
    """A response record for a page that was stored without its archive."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + body
    headers = [
        ("WARC-Type", "response"), ("WARC-Record-ID", record_id), ("WARC-Date", date), ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", digest(body)), ("WARC-Block-Digest", digest(block)), ("Content-Type", "application/http; msgtype=response"),
    ]
    return serialise(headers, block)
