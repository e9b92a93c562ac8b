"""Personal data in texts: patterns with checks for the clear cases, and a trained tagger for the others.

Spans are code points, end exclusive. The patterns' spans always stay. The tagger (a character-level
bidirectional LSTM with CRF transitions) adds spans that no pattern describes, such as a phone number
without a country code or an address with its sign in brackets.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import tables, tagger

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
EXAMPLE = 64
BATCH_CHARS = 1 << 21

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def patterns(text: str) -> list[Span]:
    """Leftmost spans of each kind that pass its check, in order of start and kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append((start, 0, end := m.end()))
        at = text.find("@", at + 1)
    if not (first := _DIGIT.search(text)):
        return found
    # The other kinds begin with a digit or a plus before one, and end with a digit.
    part = max(first.start() - 1, 0), len(text)
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text, *part)
              if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m.groups())]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text, *part)
              if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text, *part) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _made_up(kind: int, rng: random.Random) -> str:
    """An invented value of a kind, as a pattern would find it or in a looser way of writing."""
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8)))
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    if kind == 0:
        sign, dot = rng.choice([("@", "."), ("@", "."), (" at ", " dot "), ("(at)", "."), ("[at]", "[dot]")])
        name = word() + rng.choice(["", "." + word(), "." + number(2), "_" + word()])
        return name + sign + dot.join([word() + rng.choice(["", number(1)]), word(), rng.choice(["com", "org", "net"])])
    if kind == 1:
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == 2:
        body = number(15)
        body += next(d for d in "0123456789" if luhn(body + d))
        return rng.choice(["", " ", "-"]).join([body[:4], body[4:8], body[8:12], body[12:]])
    a, b, c = number(3), number(3), number(4)
    return rng.choice([f"+1 ({a}) {b}-{c}", f"+{number(2)} {a} {b} {c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}"])


def examples(texts: list[str], count: int = 4000, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts with tags from the patterns, two thirds with an invented value put in."""
    rng = random.Random(seed)
    codes, tags = np.zeros((count, EXAMPLE), np.uint8), np.zeros((count, EXAMPLE), np.uint8)
    texts = [t for t in texts if t] or ["some text without anything in it, and more of it. "]
    for i in range(count):
        text = rng.choice(texts)
        at = rng.randrange(max(1, len(text) - EXAMPLE))
        near = text[at:at + EXAMPLE]
        marks = np.zeros(len(near), np.uint8)
        for start, kind, end in patterns(near):
            marks[start:end] = kind + 1
        if rng.random() < 0.66:
            kind, cut = rng.randrange(4), near.find(" ", rng.randrange(EXAMPLE // 2)) + 1
            value = _made_up(kind, rng)
            near = near[:cut] + value + " " + near[cut:]
            marks = np.concatenate([marks[:cut], np.full(len(value), kind + 1), [0], marks[cut:]])
        near = near[:EXAMPLE]
        codes[i, :len(near)], tags[i, :len(near)] = tagger.encode(near), marks[:EXAMPLE]
    return codes, tags


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged span has the parts that its kind cannot do without."""
    n = len(_digits(text))
    if kind == 0:
        return bool(re.search(r"@|\bat\b", text)) and bool(re.search(r"\.|\bdot\b", text)) and len(text) >= 8
    if re.search(r"[^0-9+(). -]", text):
        return False
    return {1: 4 <= n <= 12 and text.count(".") == 3, 2: 13 <= n <= 19, 3: 9 <= n <= 15}[kind]


def added(text: str, tags: np.ndarray, base: list[Span]) -> list[Span]:
    """Runs of one tag that touch no base span, without white space at their ends."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    out = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if kind := int(tags[start]):
            piece = text[start:end]
            start, end = start + len(piece) - len(piece.lstrip()), end - len(piece) + len(piece.rstrip())
            if _plausible(kind - 1, text[start:end]) and all(end <= s or e <= start for s, _, e in base):
                out.append((start, kind - 1, end))
    return out


def train(texts: DataFrame, text_col: str = "text", rows: int = 500) -> tagger.Params:
    """A tagger from the patterns' spans and invented values in windows of at most ``rows`` texts.

    The texts are chosen by a hash; of each, a kilobyte at a hashed place is used.
    """
    length = F.greatest(F.length(text_col) - 1000, F.lit(1))
    spot = F.pmod(F.xxhash64(text_col, F.lit(2)), length).cast("int") + 1
    sample = (tables.hashed_sample(texts.select(text_col), text_col, rows).where(F.length(text_col) > 0)
              .select(F.substring(text_col, spot, F.lit(1000)).alias("t")).orderBy("t"))
    return tagger.fit(*examples([r.t for r in tables.stored(sample).collect()]), len(KINDS) + 1)


def _text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame, model: tagger.Params, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and the hash cover the patterns' spans; ``spans`` lists those and the tagger's, as
    kind:start:end by start, joined by commas. A null text counts as empty and has no spans.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def groups(texts: list[str]) -> Iterator[list[str]]:
        batch, size = [], 0
        for t in texts:
            batch.append(t)
            size += len(t)
            if size > BATCH_CHARS:
                yield batch
                batch, size = [], 0
        yield batch

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for texts in groups([t or "" for t in pdf["text"]]):
                for text, tags in zip(texts, tagger.tag([tagger.encode(t) for t in texts], model)):
                    base = patterns(text)
                    counts = [sum(kind == k for _, kind, _ in base) for k in range(4)]
                    rows.append((*counts, hashlib.sha256(_text(base).encode()).hexdigest(),
                                 _text(sorted(base + added(text, tags, base)))))
            out = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
            out.insert(0, "id", pdf["id"].to_numpy())
            yield out

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(find, f"id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                                    "spans string").withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    docs = tables.read(spark, data_dir, "documents")
    return personal_data(docs, train(docs))
