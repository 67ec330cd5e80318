"""Personal data in texts, replaced by surrogates of the same kind.

A surrogate comes from a keyed permutation of all values that are written alike:
letters become letters of the same script and case, digits become digits, given names
become names of the same gender and script, card numbers keep a right check digit.  So

* one value has one surrogate in all documents, however a number is punctuated,
* two values never share one, and no value stays as it was.

`surrogate_collisions` checks this over a corpus.  Documents are not shuffled.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.given_names import ALSO_WORDS, COMMON, GIVEN_NAMES, TITLES
from tallyspark.tables import load

#: Characters that may stand for each other.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "çñß", "αεηιουω", "βγδζθκλμνξπρστφχψ",
             "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "".join(map(chr, range(0x4E00, 0x9FA6))))
HEX = "0123456789abcdef"
#: Characters that are permuted together; the noise of a round covers 64 bytes.
PIECE = 64
PLACE = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}

GROUPS = {n.lower(): (group, i) for group in GIVEN_NAMES for i, n in enumerate(group)}


def _any_of(words: Iterable[str]) -> str:
    """A pattern for the words that tries each beginning once."""
    tails: dict[str, list[str]] = {}
    for word in words:
        tails.setdefault(word[:1], []).append(word[1:])
    ends = tails.pop("", None)
    return f"(?:{'|'.join(re.escape(c) + _any_of(t) for c, t in tails.items())}){'?' if ends else ''}" if tails else ""


NAMES = _any_of(n for group in GIVEN_NAMES for n in group if n not in ALSO_WORDS)
WORDY = rf"{_any_of(ALSO_WORDS)}(?! {_any_of(COMMON)}\b)"
CAPITAL = r"[^\W\d_a-zа-я]"
#: A family name, after initials, further given names and particles.
FAMILY = (rf"(?:(?:{CAPITAL}\.|{NAMES}|{_any_of('van von der den de di da del della la dos du bin ibn al'.split())}) ){{0,4}}"
          rf"(?:[A-Z]['’])?{CAPITAL}[^\W\d_]{{1,30}}(?:-{CAPITAL}[^\W\d_]{{1,30}})?\b")
TITLED = rf"(?!{_any_of(COMMON)}\b)(?:{CAPITAL}\. ?){{0,3}}[A-ZÀ-ÞА-ЯЁ][^\W\d_]{{1,30}}(?:-{CAPITAL}[^\W\d_]{{1,30}})?\b(?: (?!{_any_of(COMMON)}\b){FAMILY})?"
#: An assigned value: up to its closing quote, or else to a blank, less the punctuation before that.
SECRET = (r"(?<=\")[^\"\n]{8,}(?=\")|(?<=')[^'\n]{8,}(?='(?!\w))"
          r"|(?![\"'])(?:[^\s\"']|[\"'](?=\w)){8,}(?<![.,;:!?)\]}])")
OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Country codes; none begins another.
COUNTRY = "(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
DIGIT, TRUNK = r"(?:(?:[ ./-]| ?\(|\)[ -]?)?[0-9])", r"(?: ?\(0\))?"
#: Three, three and four digits, or an international number; where a country's numbers have one length, no more is taken.
PHONE = (r"(?P<phone>(?<![\w.+-])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
         rf"|(?:\+|00(?=[1-9][0-9]{{0,2}}[ .-]))(?:(?:[17]|44|52|9[0-2]){TRUNK}{DIGIT}{{10}}|(?:27|3[134]|41|48|6[16]){TRUNK}{DIGIT}{{9}}"
         rf"|4[57]{TRUNK}{DIGIT}{{8}}|(?=[1-9]){COUNTRY}{TRUNK}{DIGIT}{{6,11}}))(?![\w-]))")
NUMBER = r"(?P<number>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))"
PATTERN = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-]))"
    rf"|{PHONE}"
    rf"|(?P<address>(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.[0-9]))"
    rf"|{NUMBER}"
    r"|(?P<card>(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-]))"
    rf"|(?i:\b(?:token|secret|password|passwd|api[_-]?key))\s{{0,3}}[=:]\s{{0,3}}[\"']?(?P<secret>{SECRET})"
    rf"|\b(?:{_any_of(TITLES)}\.? (?P<titled>{TITLED})|(?P<name>(?:{NAMES}|{WORDY})(?:-{CAPITAL}[^\W\d_]{{1,30}})? {FAMILY}))")
#: Usual ways to write a card number.
CARD = (r"(?=2[2-7]|[3-6])(?:[0-9]{13,19}|[0-9]{4}(?P<gap>[ -])(?:[0-9]{4}(?P=gap)){2}[0-9]{4}"
        r"|[0-9]{4}(?P<space>[ -])[0-9]{6}(?P=space)[0-9]{4,5})(?![\w-])")
USUAL_CARD = re.compile(CARD)
#: Numbers that may stand beside others, where blanks between them would make one long number of all.
NUMBERS = re.compile(rf"{PHONE}|{NUMBER}|(?P<card>(?<![\w.-]){CARD})")


class Permutation:
    """Keyed permutations without fixed points of 0 .. size - 1, for any size above 1."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()

    def _rounds(self, x: int, size: int, tweak: str, back: bool) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:  # leave the range of the network and it goes on, until a value fits
            left, right = x >> half, x & mask
            for i in reversed(range(6)) if back else range(6):
                fed = left if back else right
                noise = int.from_bytes(blake2b(f"{tweak}/{size}/{i}/{fed}".encode(), key=self.key, digest_size=min(64, half // 8 + 1)).digest()) & mask
                left, right = (right ^ noise, left) if back else (right, left ^ noise)
            x = left << half | right
            if x < size:
                return x

    def of(self, x: int, size: int, tweak: str) -> int:
        """The value after `x` on one secret round trip through all values."""
        return self._rounds((self._rounds(x, size, tweak, True) + 1) % size, size, tweak, False) if size > 1 else x

    def text(self, value: str, tweak: str, alphabet: str = "") -> str:
        """Permute among the texts that have characters of the same alphabets and case in the same places.

        Long texts go piece by piece, each in an order that depends on all before it.
        """
        out, before = [], blake2b(key=self.key)
        for lo in range(0, len(value), PIECE):
            out.append(self._piece(value[lo:lo + PIECE], f"{tweak}/{before.hexdigest()}" if lo else tweak, alphabet))
            before.update(value[lo:lo + PIECE].lower().encode())
        return "".join(out)

    def _piece(self, value: str, tweak: str, alphabet: str) -> str:
        where = {c: (alphabet, i) for i, c in enumerate(alphabet)} or PLACE
        low = [c.lower() if len(c.lower()) == 1 else c for c in value]
        x, size = 0, 1
        for c in low:
            if c in where:
                own, i = where[c]
                x, size = x * len(own) + i, size * len(own)
        x, out = self.of(x, size, tweak), []
        for c, old in zip(reversed(low), reversed(value)):
            if c in where:
                own = where[c][0]
                x, i = divmod(x, len(own))
                c = own[i].upper() if old != c and len(own[i].upper()) == 1 else own[i]
            else:
                c = old
            out.append(c)
        return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The digit that makes a card number with these first digits valid."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def subscriber(phone: str) -> tuple[str, str]:
    """The digits after the country code, and the number in one form for all ways to write it.

    Numbers of ten digits are known without their country code too, so it doesn't count there.
    """
    whole = re.sub("^00(?=[0-9]{9})", "+", re.sub("[^0-9+]", "", phone.replace("(0)", "")))
    own = re.sub(rf"^\+{COUNTRY}", "", whole)
    return own, own if len(own) == 10 else whole


def is_card(value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return check_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1


def _punctuated(like: str, digits: str) -> str:
    """`digits` from the right in the places of the digits of `like`; further left, `like` stays."""
    out, left = list(like), list(digits)
    for i in reversed(range(len(out))):
        if out[i].isdigit() and left:
            out[i] = left.pop()
    return "".join(out)


def card_at(text: str, start: int, end: int) -> str:
    """The card number that starts a stretch of digits, blanks and hyphens, or nothing.

    Digits written in an unusual way are one only if no other number begins among them.
    """
    for m in NUMBERS.finditer(text, start, end + 32):  # room for a number that begins before `end`
        if m.start() < end and (m.lastgroup != "card" or is_card(m[0])):
            return m[0] if m.start() == start and m.lastgroup == "card" else ""
    return text[start:end] if is_card(text[start:end]) else ""


def surrogate(kind: str, value: str, permute: Permutation) -> str | None:
    """What stands for a value of a kind, or None if it isn't one."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        if not is_card(digits):
            return None
        new = permute.text(digits[:-1], kind)
        return _punctuated(value, new + check_digit(new))
    if kind == "phone":  # the country code stays
        return _punctuated(value, permute.text(subscriber(value)[0], kind))
    if kind == "address":
        whole = permute.of(int.from_bytes(bytes(map(int, value.split(".")))), 1 << 32, kind)
        return ".".join(map(str, whole.to_bytes(4)))
    if kind == "email":
        user, host = value.split("@")
        host, _, top = host.rpartition(".")
        return f"{permute.text(user, kind)}@{permute.text(host, 'host')}.{top}"
    if kind == "secret" and not set(value.lower()) - set(HEX) and (value == value.lower() or value == value.upper()):
        new = permute.text(value.lower(), kind, HEX)
        return new if value == value.lower() else new.upper()
    if kind == "name":
        given, blank, family = value.partition(" ")
        if family and given.lower() in GROUPS:
            group, i = GROUPS[given.lower()]
            new = group[permute.of(i, len(group), group[0])]
            new = new.upper() if given.isupper() else new
        else:
            new = permute.text(given, kind)
            while family and new.lower() in GROUPS:  # those stand for each other only
                new = permute.text(new, kind)
        return new + blank + permute.text(family, kind)
    return permute.text(value, kind)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail addresses, phone, card and social-security numbers, network addresses,
    assigned secrets, full names and names after a title in `text`.

    Returns the columns of `docs` and `replaced`: for each replacement in order, its kind,
    a keyed digest of the value (alike for all ways to write it) and the surrogate.  A null
    text stays null and has no replacements.  The same key gives the same surrogates.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "replaced")
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string()), ("surrogate", pa.string())]))

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key)

        def one(text: str) -> tuple[str, list]:
            found, out, done, at, numbers = [], [], 0, 0, 0
            while m := PATTERN.search(text, at):
                kind = m.lastgroup
                value, start = m[kind], m.start(kind)
                kind = "name" if kind == "titled" else kind
                if kind == "card":  # within a stretch that isn't one, only usual forms count
                    value = card_at(text, start, m.end()) if start >= numbers else (c[0] if (c := USUAL_CARD.match(text, start)) else "")
                    numbers = max(numbers, m.end())
                new = surrogate(kind, value, permute) if value else None
                if new in (None, value):
                    at = m.start() + 1
                    continue
                plain = subscriber(value)[1] if kind == "phone" else re.sub("[^0-9]", "", value) if kind == "card" else value.lower()
                found.append({"kind": kind, "value": blake2b(f"{kind}/{plain}".encode(), key=permute.key, digest_size=16).hexdigest(), "surrogate": new})
                out += text[done:start], new
                done = at = start + len(value)
            return "".join([*out, text[done:]]) if found else text, found

        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                results = [(None, []) if t is None else one(t) for t in part["text"].to_pylist()]
                part = part.set_column(part.schema.get_field_index("text"), "text", pa.array([t for t, _ in results], pa.string()))
                yield pa.record_batch([*part.columns, pa.array([f for _, f in results], kinds)], names=[*part.schema.names, "replaced"])

    return docs.drop("replaced").mapInArrow(replaced, f"{fields}, replaced array<struct<kind: string, value: string, surrogate: string>>")


def surrogate_collisions(replaced: DataFrame) -> DataFrame:
    """Values that share a surrogate, and surrogates that share a value: none, if all is well."""
    new = F.col("r.surrogate")
    phone = F.regexp_replace(F.regexp_replace(F.regexp_replace(new, r"\(0\)", ""), "[^0-9+]", ""), "^00(?=[0-9]{9})", "+")
    pairs = replaced.select(F.explode("replaced").alias("r")).select(
        "r.kind", "r.value", F.when(F.col("r.kind") == "card", F.regexp_replace(new, "[^0-9]", ""))
        .when(F.col("r.kind") == "phone", F.regexp_replace(phone, rf"^\+{COUNTRY}([0-9]{{10}})$", "$1"))
        .otherwise(F.lower(new)).alias("surrogate")).distinct()
    shared = [pairs.groupBy("kind", F.col(c).alias("shared")).count().where("count > 1") for c in ("value", "surrogate")]
    return shared[0].union(shared[1])


def session_key(spark: SparkSession) -> str:
    """The secret in `spark.tallyspark.surrogateSecret`, or else a random one, of which nothing is kept.

    Spark hides settings with `secret` in their name in its logs.  Only a secret of one's own
    gives the same surrogates again in a later run.
    """
    return spark.conf.get("spark.tallyspark.surrogateSecret", None) or secrets.token_hex(32)


def replace_personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """All `documents` with surrogates in place of personal data."""
    return replace_personal_data(load(spark, root, "documents"), session_key(spark)).withColumn("n_replaced", F.size("replaced"))
