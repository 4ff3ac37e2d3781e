"""Find credentials in texts, and take them out.

Fixed patterns find assignments to telling names, access key ids and long hex
strings.  Beyond those, any long string with a word like ``password`` or
``credential`` in the text around it is reported if it is news to a compressor
that knows common identifiers and that text: random strings add almost a byte
per character, names and words far less.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from listing_lake.llm import words

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
# Kind of finding, pattern, and the group that must reach a length.
PATTERNS = (("assign", _ASSIGN, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
            ("hex", re.compile("[0-9a-f]{32,}"), 0, 32))
# A string in question: long, perhaps with the short last line of a wrapped key; the name it is
# assigned to, which is no part of it; and its parts, for a secret among the words of a path.
_LONG = re.compile(r"(?<![A-Za-z0-9+/_.=~-])[A-Za-z0-9+/_.=~-]{15,}[A-Za-z0-9+/_=~-]"
                   r"(?:(?:\s|\\[nr]){1,4}[A-Za-z0-9+/=]{1,15}(?=(?:\s|\\[nr]){1,4}-----END ))?")
_NAME = re.compile(r"[A-Za-z_.-]+=(?=[^=]{16})")
_PART = re.compile(r"[A-Za-z0-9+_=~-]{16,}")
_LETTER = re.compile("[A-Za-z]")
_TELLING = re.compile(r"auth|bearer|credential|passphrase|password|passwd|pwd|secret|token|private|signature|session"
                      r"|client|access|key", re.IGNORECASE | re.ASCII)
_TELLING_PART = re.compile(rf"(?<![A-Za-z0-9])(?:{_TELLING.pattern})(?![A-Za-z0-9])", re.IGNORECASE | re.ASCII)
# Characters of ordinary text on each side of a string that the compressor sees and that may hold
# a telling word, and the bytes per character from which a string is new.
CONTEXT, NOVEL_BYTES = 200, 0.8
# Goes before the context, so that the compressor codes letters by frequency in short texts too.
PROSE = """You can log in again once everything has been set up for you. In case of any trouble, please write to the
people on duty; they answer during office hours and would like to know your name, the machine, and when it failed. """
# Names that are common in code and settings, and so not secret.
IDENTIFIERS = """
access account address admin allow application argument array async attribute author auth authorization await
backend backup base64 boolean branch bucket buffer build bytes cache callback catalog certificate channel character
class client cluster column command comment commit common component config configuration connection console const
container content context control cookie count create credential current database dataset date default define delete
deploy description development device directory disable document domain download element email enable encoding endpoint
engine environment error event example exception execute export expression extension false feature field file filter
final float folder format function gateway generate github global group handler hash header height host http https
identifier image import include index input insert instance integer interface internal invalid item javascript json
kernel key keyword label language latest length level library license limit list local location login logger manager
master maximum memory message metadata method minimum model module monitor name namespace network node none null number
object offset operation option order output package page parameter parent parser password path pattern permission
placeholder platform plugin policy port prefix primary private process production profile project property protocol
provider proxy public python query queue random range read record redirect reference region register release remote
replace request required resource response result return role route runtime sample schedule schema scope script search
secret security select sequence server service session setting signature size socket source start static status storage
stream string struct style subject submit suffix support switch system table target template temp test text thread time
timeout timestamp title token total trace transaction true type undefined unique unit update upload user username uuid
valid value variable vector verify version view virtual warning width window workflow write xml yaml your_key_here
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000 xxxxxxxxxxxxxxxx 2020-01-01 localhost:8080
"""


def _compressor() -> zstandard.ZstdCompressor:
    names = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=names, write_content_size=False)


def _without(text: str, spans: list[tuple[int, int]], keep: re.Pattern | None = None) -> tuple[str, list[int]]:
    """The text without the spans, except for what ``keep`` finds in them, and the place of each in the result."""
    pieces, places, at, length = [], [], 0, 0
    for start, end in spans:
        pieces.append(text[at:start])
        length += len(pieces[-1])
        places.append(length)
        if keep:
            pieces.append(" ".join(keep.findall(text, start, end)))
            length += len(pieces[-1])
        at = end
    return "".join(pieces) + text[at:], places


def _novel(text: str, known: list[tuple[int, int]], compressor: zstandard.ZstdCompressor) -> list[tuple[int, int]]:
    """Long strings that are new to the compressor and near a telling word, unless a known span covers them."""
    strings = []
    for found in _LONG.finditer(text):
        name = _NAME.match(text, *found.span())
        strings.append((name.end() if name else found.start(), found.end()))
    # neighbours of the same kind, as the lines of a key, would make each other look common
    plain, places = _without(text, strings)
    new = []
    for (start, end), place in zip(strings, places):
        around = (PROSE + plain[max(0, place - CONTEXT):place + CONTEXT]).encode()
        least = len(compressor.compress(around))
        parts = [part.span() for part in _PART.finditer(text, start, end)]
        for a, b in dict.fromkeys([(start, end), *parts]):
            if (_LETTER.search(text, a, b)
                    and len(compressor.compress(around + text[a:b].encode())) - least >= NOVEL_BYTES * (b - a)):
                new.append((a, b))
                if (a, b) == (start, end):
                    break
    # a key of many lines is as near to its heading as its first line
    plain, places = _without(text, new, _TELLING_PART)
    starts, reach = [a for a, _ in known], list(itertools.accumulate((b for _, b in known), max))
    spans = []
    for (start, end), place in zip(new, places):
        before = bisect.bisect_right(starts, start)
        if not (before and reach[before - 1] >= end) and _TELLING.search(plain, max(0, place - CONTEXT), place + CONTEXT):
            spans.append((start, end))
    return spans


def find_secrets(text: str, compressor: zstandard.ZstdCompressor) -> list[tuple[int, int, str]]:
    """Start, end and kind of each finding, in order; findings of one kind don't overlap."""
    spans = [(found.start(), found.end(), rank, kind) for rank, (kind, pattern, group, least) in enumerate(PATTERNS)
             for found in pattern.finditer(text) if found.end(group) - found.start(group) >= least]
    if _TELLING.search(text):
        known = sorted(span[:2] for span in spans)
        spans += [(start, end, len(PATTERNS), "novel") for start, end in _novel(text, known, compressor)]
    return [(start, end, kind) for start, end, _, kind in sorted(spans, key=lambda span: (span[0], span[2]))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor, base = _compressor(), [kind for kind, *_ in PATTERNS]
    for batch in words.slices(batches, "text"):
        found = [find_secrets(text or "", compressor) for text in batch.column("text").to_pylist()]
        listed = [[(kind, f"{kind}:{start}:{end}") for start, end, kind in spans] for spans in found]
        plain = [",".join(name for kind, name in spans if kind in base) for spans in listed]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"),
             *[pa.array([sum(kind == own for own, _ in spans) for spans in listed], pa.int64()) for kind in (*base, "novel")],
             pa.array([hashlib.sha256(names.encode()).hexdigest() for names in plain]),
             pa.array([",".join(name for _, name in spans) for spans in listed])],
            names=["doc_id", *[f"n_{kind}" for kind in (*base, "novel")], "base_sha256", "spans"])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Findings in each document, one row per input row.

    Reads ``doc_id`` and ``text``.  Returns the findings of each kind
    (``n_assign``, ``n_access``, ``n_hex``, ``n_novel``), ``spans`` with all of
    them as ``kind:start:end``, comma-joined, in characters with the end
    exclusive, and ``base_sha256``, a digest of the spans that fixed patterns
    found.  A null or empty text has no findings.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string")


def _redact(batches: Iterator[pa.RecordBatch], mark: str) -> Iterator[pa.RecordBatch]:
    compressor = _compressor()
    for batch in words.slices(batches, "text"):
        texts = batch.column("text").to_pylist()
        for i, text in enumerate(texts):
            pieces, at = [], 0
            for start, end, _ in find_secrets(text, compressor) if text else []:
                if start >= at:
                    pieces += [text[at:start], mark]
                at = max(at, end)
            if pieces:
                texts[i] = "".join(pieces) + text[at:]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def redact_secrets(documents: DataFrame, mark: str = "[removed]") -> DataFrame:
    """The same documents with every finding in ``text`` replaced by ``mark``; all else stays."""
    return documents.mapInArrow(functools.partial(_redact, mark=mark), documents.schema)
