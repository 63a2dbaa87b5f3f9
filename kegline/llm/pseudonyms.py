"""Format-preserving pseudonyms for private values in texts.

A keyed Feistel network permutes each kind of value within its own format: a
valid card number becomes another valid one, a date another date, a mail address
one with as many letters. The permutation depends on the key and the value only,
so equal values stay linked across documents, however they are written.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 10
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

SECRET = r"token|secret|password|passwd|api[_-]?key"
FINDERS = {
    # Names are read once, from where they begin, so that a long run of letters takes linear time.
    "email": r"(?<![\w.+-])[\w.+-]*+(?<=[\w.+-])@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": rf"(?:(?<![A-Za-z0-9])(?i:{SECRET})|(?<=[a-z0-9])(?:Token|Secret|Password|Passwd|Api[_-]?Key))(?![A-Za-z0-9])"
    # The name may have more parts, such as access_token or SECRET_KEY; the last keyword in it counts.
    rf"(?:[_.-]+(?!(?i:{SECRET})(?![A-Za-z0-9]))[A-Za-z0-9]+)*+"
    r"\W{0,3}[:=]\W{0,3}(?P<value>(?!(?:undefined|function)\b)[\w+/=-]{8,})",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "date": r"(?<![\d/-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})(?![\d/-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}",
}
CARD, GROUP = re.compile(FINDERS["card"], re.ASCII), re.compile("[0-9]+")
USUAL_CARD = re.compile(r"[2-6](?:\d{12,18}|\d{3}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{1,3})?|\d{3}([ -])\d{6}\2\d{4,5})", re.ASCII)
FIND = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in FINDERS.items()), re.ASCII)
MAYBE = re.compile(f"[0-9@]|(?i:{SECRET})").search  # all finders need one of these
PIECE = 256  # letters and digits permuted at once


def luhn_digit(digits: str) -> str:
    """The check digit that makes a card number of ``digits`` valid."""
    doubled = (int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits)))
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def permute(number: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of range(size): a Feistel network on two uneven halves."""
    left = 1 << (size.bit_length() // 2)
    right = -(-size // left)
    while True:  # where size isn't left * right, walk on until inside
        a, b = divmod(number, right)
        for step in range(ROUNDS):
            other = b if step % 2 == 0 else a
            width = max(16, (max(left, right).bit_length() + 64) // 8)
            seed = f"{kind}:{size:x}:{step}:{other:x}".encode()
            mixed = b"".join(blake2b(seed + b":%d" % k, key=key, digest_size=64).digest() for k in range(-(-width // 64)))
            value = int.from_bytes(mixed[:width], "big")
            if step % 2 == 0:
                a = (a + value) % left
            else:
                b = (b + value) % right
        number = a * right + b
        if number < size:
            return number


def _pieces(text: str, key: bytes, kind: str, use: Callable[[str, bytes, str], str]) -> str:
    """``use`` on each piece of a long text, under a kind that depends on all before it."""
    out = []
    for at in range(0, len(text), PIECE):
        out.append(use(text[at : at + PIECE], key, kind))
        kind = blake2b(f"{kind}:{text[at : at + PIECE]}".encode(), key=key, digest_size=16).hexdigest()
    return "".join(out)


def _spelling(text: str, key: bytes, kind: str) -> str:
    """Letters and digits permuted, all else, and the case, left as it is."""
    return _pieces(text, key, kind, _spelled)


def _hexadecimal(text: str, key: bytes, kind: str) -> str:
    new = f"{permute(int(text, 16), 16 ** len(text), key, kind):0{len(text)}x}"
    return new.upper() if text.isupper() else new


def _spelled(text: str, key: bytes, kind: str) -> str:
    radix = [10 if c.isdigit() else 26 for c in text if c.isascii() and c.isalnum()]
    number = 0
    for c, r in zip((c for c in text.lower() if c.isascii() and c.isalnum()), radix):
        number = number * r + (ord(c) - (48 if r == 10 else 97))
    number = permute(number, prod(radix), key, kind) if radix else 0
    out = []
    for c in reversed(text):
        if c.isascii() and c.isalnum():
            number, digit = divmod(number, 10 if c.isdigit() else 26)
            c = chr(digit + (48 if c.isdigit() else 65 if c.isupper() else 97))
        out.append(c)
    return "".join(reversed(out))


def _digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    left = iter(digits)
    return re.sub("[0-9]", lambda _: next(left), text)


def _card(text: str, key: bytes) -> str:
    body = _spelling(re.sub("[^0-9]", "", text)[:-1], key, "card")
    return _digits(text, body + luhn_digit(body))


def _card_from(text: str, start: int) -> tuple[bool, int] | None:
    """Whether the card number that begins at ``start`` is written as usual, and its
    end. Numbers next to it, such as an expiry date, aren't part of it: of the runs
    of whole groups of digits with a right check digit, a usual one counts, then the longest."""
    run, found = CARD.match(text, start), []
    for group in GROUP.finditer(run[0] if run else ""):
        end = start + group.end()
        digits = re.sub("[^0-9]", "", text[start:end])
        if len(digits) > 12 and not GROUP.match(text, end) and luhn_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1:
            found.append((bool(USUAL_CARD.fullmatch(text, start, end)), end))
    return max(found, default=None)


def card_end(text: str, start: int) -> int | None:
    """Where the card number that begins at ``start`` ends. None if none does, or if
    only one that isn't written as usual does and a usual one begins within it."""
    found = _card_from(text, start)
    if not found:
        return None
    usual, end = found
    later = [start + g.start() for g in re.finditer(r"(?<=[ -])[0-9]", text[start:end])]
    return None if not usual and any((_card_from(text, k) or (False,))[0] for k in later) else end


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    number = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, number.to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    dashed = "-" in text
    parts = [int(p) for p in re.split("[-/]", text)]
    year, month, day = parts if dashed else (parts[2], parts[1], parts[0]) if parts[1] <= 12 else (parts[2], parts[0], parts[1])
    try:
        ordinal = dt.date(year, month, day).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= ordinal <= LAST_DAY:
        return None
    new = dt.date.fromordinal(FIRST_DAY + permute(ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
    return new.isoformat() if dashed else f"{new:%d/%m/%Y}" if parts[1] <= 12 else f"{new:%m/%d/%Y}"


def _phone(text: str, key: bytes) -> str:
    code = re.match(r"\+\d{1,3}(?=\D)|", text)[0]  # the country stays
    rest = text[len(code) :]
    return code + _digits(rest, _spelling(re.sub("[^0-9]", "", rest), key, "phone"))


def _email(text: str, key: bytes) -> str | None:
    address = text.lstrip("_.+-")
    if address[0] == "@":
        return None
    name, _, ending = address.rpartition(".")
    return f"{text[: len(text) - len(address)]}{_spelling(name, key, 'email')}.{ending}"


def _secret(text: str, key: bytes) -> str:
    value = text.lstrip("=")
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):  # hexadecimal digits stay such
        return text[: len(text) - len(value)] + _pieces(value, key, "hex", _hexadecimal)
    return text[: len(text) - len(value)] + _spelling(value, key, "secret")


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "secret": _secret, "ip": _ip, "date": _date, "phone": _phone, "card": _card,
    "ssn": lambda text, key: _digits(text, _spelling(text.replace("-", ""), key, "ssn")),
}


def pseudonymize_text(text: str, key: bytes) -> tuple[str, int]:
    """The text with its private values replaced, and how many were. What looks like
    a value but isn't valid (a card's check digit, an address, a date) stays."""
    if not MAYBE(text):
        return text, 0
    out, count, kept, at = [], 0, 0, 0
    while match := FIND.search(text, at):
        start, at = match.span("value" if match.lastgroup == "secret" else 0)
        if match.lastgroup == "card":
            end = card_end(text, start)
            if end is None:  # go on behind the first digits: another value may follow them
                at = GROUP.match(text, start).end()
                continue
            at = end
        new = REPLACE[match.lastgroup](text[start:at], key)
        if new is not None:
            out += text[kept:start], new
            count, kept = count + 1, at
    return "".join(out) + text[kept:], count


def pseudonymize(docs: DataFrame, key: str, count_column: str | None = None) -> DataFrame:
    """``docs`` with the private values of ``text`` replaced by pseudonyms under ``key``.

    Mail and IP addresses, phone, card and social security numbers, dates and
    secrets behind a name such as ``token =``. All rows and columns stay; a NULL
    text stays NULL. ``count_column`` adds the number of values replaced, in place
    of a column of that name."""
    secret = blake2b(key.encode(), digest_size=32).digest()
    kept = docs.drop(count_column) if count_column else docs
    at = next(k for k, c in enumerate(kept.columns) if c.lower() == "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, 0) if t is None else pseudonymize_text(t, secret) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([t for t, _ in done], pa.string())
            names = list(batch.schema.names)
            if count_column:
                columns.append(pa.array([n for _, n in done], pa.int64()))
                names.append(count_column)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = kept.schema
    return kept.mapInArrow(run, type(schema)(list(schema.fields)).add(count_column, "long") if count_column else schema)
