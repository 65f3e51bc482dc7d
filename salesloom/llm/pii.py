"""Personal data: patterns propose spans, checks confirm them, nearby words adjust their score."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from salesloom.llm.text import map_texts

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "national_id", "local_phone"]
#: Words that make a kind more likely when they stand within NEAR characters before a span.
_CALLS = tuple("phone tel call mobile fax telefon rufnummer anruf handy mobil portable appel appeler fono llamar llame movil".split())
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "mastercard", "credit", "payment", "karte", "kreditkarte", "carte", "tarjeta"),
    "phone": _CALLS,
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social", "security", "tax", "insurance"),
    "local_phone": _CALLS,
}
#: Score of a span whose check passed, before nearby words add CONTEXT_GAIN.
START = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "iban": 0.9, "national_id": 0.3, "local_phone": 0.3}
CONTEXT_GAIN, LEAST, NEAR = 0.3, 0.5, 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?0?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")
_WORDS = re.compile(r"[a-z]+")


def luhn(digits: str) -> bool:
    """Whether the card-number checksum holds."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether the account-number checksum holds."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    """An address is the whole run of local characters before an @ with a dotted domain after it."""
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _proposed(text: str):
    """Confirmed spans (kind, start, end) in no order."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        end = m.end()
        while end - m.start() >= 15:  # words in capitals may follow the number
            if mod97(text[m.start() : end].replace(" ", "")):
                yield "iban", m.start(), end
                break
            end = text.rfind(" ", m.start(), end)
    for m in _NATIONAL.finditer(text):
        yield "national_id", *m.span()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of personal data, by start and then kind; ends are exclusive."""
    found = []
    for kind, start, end in _proposed(text or ""):
        near = _WORDS.findall(text[max(0, start - NEAR) : start].lower())
        score = START[kind] + CONTEXT_GAIN * any(w in CONTEXT[kind] for w in near)
        if score >= LEAST:
            found.append((kind, start, end, min(1.0, score)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end, score) of every row; a NULL text has none.

    Positions count code points. Emails, IP addresses, card numbers and
    international phone numbers need only pass their checks; national ids and
    local phone numbers also need a telling word before them.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        found = [spans(t) for t in batch.column(text_col).to_pylist()]
        return {id_col: batch.column(id_col), "spans": [[dict(zip(("kind", "start", "end", "score"), s)) for s in f] for f in found]}

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, spans array<struct<kind: string, start: int, end: int, score: double>>"
    return map_texts(docs.select(id_col, text_col), text_col, rows, schema)


def mask(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind, as in ``[EMAIL]``."""
    out, last = [], 0
    for kind, start, end, _ in spans(text):
        if start >= last:
            out += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*out, text[last:]]) if out else text


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` masked; other columns and NULL texts stay as they are."""

    def run(batches):
        from salesloom.llm.text import steps

        for batch in steps(batches, text_col):
            i = batch.schema.get_field_index(text_col)
            masked = pa.array([t and mask(t) for t in batch.column(i).to_pylist()], batch.schema.field(i).type)
            yield batch.set_column(i, batch.schema.field(i), masked)

    return docs.mapInArrow(run, docs.schema)
