"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, the ``://``
after a scheme, and words that announce an account number. From each anchor a
small parser walks to the borders of the address or number and checks it, so
no pattern is tried at places that cannot hold one.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: The kinds of data in the order in which they are listed. The last two are
#: addresses that carry a login, and account numbers with valid check digits.
KINDS = ("email", "ip", "card", "phone", "login", "iban")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
SCHEME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/:@?#]+:[^\s/@?#]+@[A-Za-z0-9.-]+")
#: Words that announce an international account number, and what may stand between.
ACCOUNT_CUES = ("IBAN", "Iban", "iban", "Account", "account", "Konto", "konto", "Compte", "compte", "Cuenta", "cuenta")
IBAN = re.compile(r"[^A-Z0-9\n]{0,20}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")

Span = tuple[int, int, int]  # kind, start, end


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, parser in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((str(d), "digit") for d in range(10)), *((w, "account") for w in ACCOUNT_CUES)]:
        found.add_word(anchor, (parser, len(anchor)))
    found.make_automaton()
    return found


def passes_luhn(number: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    digits = [int(d) for d in reversed(number)]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether the check digits of an international account number fit it."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def personal_spans(text: str) -> list[Span]:
    """Kind (place in ``KINDS``), start and end of all personal data, by kind, then start, in code points."""
    found: list[Span] = []
    email = at_sign = ip = card = phone = login = 0  # where the search for the next of each kind may begin
    for last, (parser, width) in _anchors().iter(text):
        here = last + 1 - width
        if parser == "digit":
            if here >= ip:
                m = IP.match(text, here)
                ip = (m or DIGITS.match(text, here)).end()
                if m and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                    found.append((1, here, ip))
            if here >= card and (m := CARD.match(text, here)):
                card = m.end()
                number = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(number) <= 19 and passes_luhn(number):
                    found.append((2, here, card))
        elif parser == "at":
            free = max(email, at_sign)
            start = free + len(text[free:here].rstrip(LOCAL_PART))
            at_sign = here + 1
            if start < here and (m := DOMAIN.match(text, here)):
                email = m.end()
                found.append((0, start, email))
        elif parser == "plus":
            if here >= phone and (m := PHONE.match(text, here)):
                phone = m.end()
                if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                    found.append((3, here, phone))
        elif parser == "scheme":
            if m := LOGIN.match(text, here):
                start = login + len(text[login:here].rstrip(SCHEME))
                if start < here:
                    found.append((4, start, m.end()))
                login = m.end()
        elif m := IBAN.match(text, last + 1):
            if passes_mod_97(m[1].replace(" ", "")):
                found.append((5, m.start(1), m.end(1)))
    return sorted(set(found))


def _find() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "value": pa.string()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": s, "end": e, "value": t[s:e]} for k, s, e in personal_spans(t)] if t else []
                    for t in (x.as_py() for x in batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, kind)], ["id", "spans"])
    return run


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data of each whole text.

    Returns one row for each input row: the id and ``spans``, an array of
    ``kind, start, end, value`` by kind as listed in ``KINDS``, then start. Positions
    count code points, the end is exclusive. Spans of one kind never overlap;
    those of two kinds may.

    A null or empty text has no spans. Repeated rows and ids give repeated
    rows; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    result = StructType([StructField("id", texts.schema["id"].dataType),
                         *StructType.fromDDL("spans array<struct<kind:string,start:int,end:int,value:string>>")])
    return texts.mapInArrow(_find(), result).withColumnRenamed("id", id_col)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
