"""Detect and mask PII (email addresses, IP addresses, card numbers and phone numbers), plain or obfuscated.

The raw text is scanned first, then rescanned after each of five transducers normalises one type of obfuscation: HTML
and URL escapes, homoglyphs and invisible characters, digits spelt as words, letters substituted for digits, and
spelt-out "at" and "dot". Each transducer records its edits, so a span found in the normalised text maps back to its
exact offsets in the source. Secrets (passwords, keys and tokens) can optionally be detected in the same way.
All patterns run in time linear in the text length.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.texts import map_texts

PII_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
_ALL_PII_KINDS = (*PII_KINDS, SECRET)

Span = tuple[str, int, int]

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Prefilter: every numeric identifier lies inside one of these runs, so only they are scanned further.
_NUMERIC_RUN = re.compile(r"[+0-9][\x20().0-9+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# (markers, pattern) pairs; a pattern only runs if the text contains one of its markers. They match values assigned to
# credential-like names, long quoted hex strings, documented formats of common keys and tokens, and PEM private keys.
_SECRET_NAMES = "token secret password passwd apikey api_key api-key access_key secret_key private_key"
_ASSIGNED_VALUE = r"""["']? {0,3}[:=] {0,3}(?:"([^\s"]{6,})"|'([^\s']{6,})'|(?=[a-z_+/-]{0,64}[0-9])([\w+/=-]{8,}))"""
_SECRET_PATTERNS = (
    (
        (":", "="),
        re.compile(
            f"(?:{_SECRET_NAMES.replace(' ', '|')}){_ASSIGNED_VALUE}", re.IGNORECASE
        ),
    ),
    (("'", '"'), re.compile(r"""["']([0-9A-Fa-f]{32,})["']""")),
    (("Bearer ",), re.compile(r"\bBearer ([\w.~+/=-]{20,})")),
    (
        ("AKIA", "_", "xox"),
        re.compile(r"\b(AKIA[0-9A-Z]{16}|(?:gh[po]_|xox[bp]-|sk_live_)[\w-]{20,})"),
    ),
    (
        ("-",),
        re.compile(
            r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=]*(?:-----END [A-Z ]{0,32}-----)?)"
        ),
    ),
)

# Cyrillic, Greek, Armenian and phonetic letters, and dashes, that look like ASCII but don't decompose to it.
_HOMOGLYPHS = {
    **dict(zip("аеіјорсухѕАВЕІЈКМНОРСТХЅ", "aeijopcyxsABEIJKMHOPCTXS")),
    **dict(zip("ԁһкӏԛԝԀҺԚԜУүҮѵѴ", "dhklqwDHQWYyYvV")),
    **dict(zip("ցհոօզսՏՕɑɡɩ", "ghnoquSOagi")),
    **dict(zip("κτχϲϳϹ", "ktxcjC")),
    **dict(zip("αινορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopuABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–−", "-"),
    "。": ".",
}

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"plus": "+"}
_DIGIT_WORD = "|".join(name for names in _DIGIT_NAMES for name in names.split())
_NUMBER_WORD_BEFORE = re.compile(
    rf"\b(?:{_DIGIT_WORD}|plus|dot)[ ,-]{{1,2}}\Z", re.IGNORECASE
)
_NUMBER_WORD_AFTER = re.compile(rf"[ ,-]{{1,2}}(?:{_DIGIT_WORD}|dot)\b", re.IGNORECASE)
_NUMBER_CONTINUATION = re.compile(rf"[ ,.-](?:[0-9]|(?:{_DIGIT_WORD}|dot)\b)")
_ENDS_IN_NUMBER_WORD = re.compile(rf"(?:{_DIGIT_WORD}|plus)[ ,.-]?\Z")
_NUMERAL_BEFORE = re.compile(r"[0-9][ .-]\Z")
_NUMERAL_AFTER = re.compile(r"[ .-][0-9]")

# Common top-level domains. A bare "at" is common in prose, so it only matches before a spelt-out dot and one of these.
_TOP_LEVEL_DOMAINS = (
    "com org net edu gov mil int info biz app dev xyz ai io co eu "
    "ar au br ca ch cl cn cz de dk ee es fi fr gr hk hu ie "
    "il ir it jp kr lt lv mx ng nl nz ph pk pl pt ro rs ru se sg sk tr tv tw ua uk us vn za"
)
_BRACKETED = r" {0,3}[\[({<] ?(?:%s) ?[\])}>] {0,3}"
_OBFUSCATED_DOT = rf"(?:{_BRACKETED % 'dot'}| dot |_dot_)"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}"
_OBFUSCATED_DOMAIN = rf"(?:{_DOMAIN_LABEL}(?:\.|{_OBFUSCATED_DOT})){{0,6}}{_DOMAIN_LABEL}{_OBFUSCATED_DOT}(?:{_TOP_LEVEL_DOMAINS.replace(' ', '|')})\b"
# An upper-case "AT" between lower-case words isn't prose, so any domain may follow it.
_CAPITAL_AT = rf"(?-i:(?<=[a-z0-9]) AT (?={_DOMAIN_LABEL}\.[a-z]))"


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of ``pattern`` using ``replace``, if the text passes the cheap ``may_apply`` precheck."""

    may_apply: Callable[[str], object]
    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def rewrite(self, text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
        """Return the rewritten text and its edits as ``(new_start, new_end, old_start, old_end)`` tuples."""
        parts, edits, cursor, shift = [], [], 0, 0
        for match in self.pattern.finditer(text) if self.may_apply(text) else ():
            if (replacement := self.replace(match)) != match[0]:
                start, end = match.span()
                parts += [text[cursor:start], replacement]
                edits.append(
                    (start + shift, start + shift + len(replacement), start, end)
                )
                cursor = end
                shift = shift + len(replacement) - (end - start)
        return "".join([*parts, text[cursor:]]), edits


def _unescape_match(match: re.Match) -> str:
    return unescape(match[0]) if match[0].startswith("&") else unquote(match[0])


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    # Drop invisible characters and combining marks, such as a stroke or a keycap.
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if len(normalized) == 1 and normalized.isascii() else character


def _may_contain_number_words(text: str) -> bool:
    """Precheck for number words. Matching the trailing separator first is several times faster than the word itself."""
    lower = text.lower()
    ends = (match.start() for match in _NUMBER_CONTINUATION.finditer(lower))
    return " dot " in lower or any(
        _ENDS_IN_NUMBER_WORD.search(lower, max(0, end - 8), end) for end in ends
    )


def _replace_number_word(match: re.Match) -> str:
    """Convert a number word to a digit only next to another or between numerals, as they are common in prose."""
    word, (start, end) = match[1].lower(), match.span(1)
    before = match.string[max(0, start - 12) : start]
    after = match.string[end : end + 12]
    is_enclosed = (
        word == "plus" or _NUMERAL_BEFORE.search(before)
    ) and _NUMERAL_AFTER.match(after)
    is_digit = (
        is_enclosed
        or _NUMBER_WORD_BEFORE.search(before)
        or _NUMBER_WORD_AFTER.match(after)
    )
    return _WORD_TO_DIGIT.get(word, match[0]) if is_digit else match[0]


# Numeric character references, plus named entities and percent escapes for the characters used in identifiers.
_ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus|nbsp|shy);|%(?:40|2[BbEe])"
)
_UNUSUAL_CHARACTER = re.compile(r"[^\x00-\x7f\xc0-\u017e]")
_LETTER_NEXT_TO_DIGIT = re.compile("[0-9](?:[.-]?[OoIl]|(?<=[OoIl].))")
# A group of digits and digit-like letters that either contains a digit or has one on both sides.
_DIGIT_HOMOGLYPHS = re.compile(
    r"\b(?=[OoIl]*[0-9])[0-9OoIl]+\b|(?<=[0-9][.-])[OoIl]+(?=[.-][0-9])"
)
_LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")

TRANSDUCERS = (
    Transducer(lambda text: "&" in text or "%" in text, _ESCAPE, _unescape_match),
    Transducer(_UNUSUAL_CHARACTER.search, _UNUSUAL_CHARACTER, _normalize_character),
    Transducer(
        _may_contain_number_words,
        re.compile(
            rf"\b({_DIGIT_WORD}|plus)\b(?:[ ,-]{{1,2}}(?=(?:{_DIGIT_WORD})\b|[0-9]))?",
            re.IGNORECASE,
        ),
        _replace_number_word,
    ),
    Transducer(
        _LETTER_NEXT_TO_DIGIT.search,
        _DIGIT_HOMOGLYPHS,
        lambda match: match[0].translate(_LETTER_TO_DIGIT),
    ),
    Transducer(
        lambda text: "dot" in text.lower()
        or any(marker in text for marker in (" AT ", *"@[({<")),
        re.compile(
            rf"(?P<at>{_BRACKETED % 'at|@'}|(?: at |_at_)(?={_OBFUSCATED_DOMAIN})|{_CAPITAL_AT}"
            rf"| @ (?={_DOMAIN_LABEL}(?:\.[a-z]|{_OBFUSCATED_DOT})))"
            rf"|{_BRACKETED % 'dot|[.]'}|(?<=[a-z0-9])(?: dot |_dot_)(?=[a-z0-9])",
            re.IGNORECASE,
        ),
        lambda match: "@" if match["at"] else ".",
    ),
)


def find_plain_spans(text: str, secrets: bool = False) -> list[Span]:
    """Return the unobfuscated PII spans in ``text``: the leftmost matches of each kind that pass its validation."""
    spans = [("email", start, end) for start, end in _find_emails(text)]
    for run in _NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text, *run.span())
                if is_valid(match[0])
            ]
    return spans + _find_secrets(text) if secrets else spans


def find_obfuscated_spans(
    text: str, plain_spans: Sequence[Span], secrets: bool = False
) -> list[Span]:
    """Return the spans found only after normalisation and not covered by ``plain_spans``, as offsets into ``text``."""
    candidates, edit_history = [], []
    for transducer in TRANSDUCERS:
        text, edits = transducer.rewrite(text)
        if edits:
            edit_history.insert(0, edits)
            for kind, start, end in find_plain_spans(text, secrets):
                for step in edit_history:
                    start = _original_span(step, start)[0]
                    end = _original_span(step, end - 1)[1]
                candidates.append((kind, start, end))
    # Drop spans that are covered by a plain or longer span of the same kind.
    plain_set = set(plain_spans)
    max_end = dict.fromkeys(_ALL_PII_KINDS, 0)
    obfuscated_spans = []
    for kind, start, end in sorted(
        {*plain_spans, *candidates}, key=lambda span: (span[1], -span[2])
    ):
        if end > max_end[kind] and (kind, start, end) not in plain_set:
            obfuscated_spans.append((kind, start, end))
        max_end[kind] = max(max_end[kind], end)
    return obfuscated_spans


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans share the first one's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    mask: bool = False,
    secrets: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and the PII ``spans`` of each full text, plus ``masked_text`` if ``mask`` is set.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``disguised`` flag. Spans are
    sorted by kind in ``PII_KINDS`` order, then by start; with ``secrets``, secret spans come last. A null or empty
    text has no spans and an empty masked text. Duplicate rows are preserved, and output columns replace ``keep``
    columns of the same name. Empty input gives empty output. Time and memory are linear in the text length.
    """

    def detect_pii(texts: pa.Array) -> dict[str, list]:
        all_spans, masked_texts = [], []
        for source in texts.to_pylist():
            plain_spans = find_plain_spans(source, secrets)
            obfuscated_spans = find_obfuscated_spans(source, plain_spans, secrets)
            flagged = [(*span, False) for span in plain_spans] + [
                (*span, True) for span in obfuscated_spans
            ]
            all_spans.append(
                sorted(
                    flagged, key=lambda span: (_ALL_PII_KINDS.index(span[0]), span[1:])
                )
            )
            if mask:
                masked_texts.append(mask_spans(source, plain_spans + obfuscated_spans))
        return {"spans": all_spans, "masked_text": masked_texts}

    spans_ddl = (
        "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    return map_texts(
        docs, text, keep, detect_pii, spans_ddl + ", masked_text string" * mask
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by expanding outwards from each @; a left-to-right search is quadratic on long words."""
    cursor = 0
    while (at_index := text.find("@", cursor)) >= 0:
        start = cursor + len(text[cursor:at_index].rstrip(_LOCAL_PART_CHARS))
        domain = _DOMAIN.match(text, at_index + 1)
        if start < at_index and domain:
            yield start, domain.end()
            cursor = domain.end()
        else:
            cursor = at_index + 1


def _find_secrets(text: str) -> list[Span]:
    patterns = (
        pattern
        for markers, pattern in _SECRET_PATTERNS
        if any(marker in text for marker in markers)
    )
    return sorted(
        {
            (SECRET, *match.span(match.lastindex))
            for pattern in patterns
            for match in pattern.finditer(text)
        }
    )


def _is_ip(match: str) -> bool:
    return all(
        len(octet := part.lstrip("0")) < 3 or (len(octet) == 3 and octet <= "255")
        for part in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _original_span(
    edits: Sequence[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map the character at ``position`` in the edited text back to its start and end offsets before the edits."""
    index = bisect_right(edits, position, key=lambda edit: edit[0])
    _, new_end, old_start, old_end = edits[index - 1] if index else (0, 0, 0, 0)
    if position < new_end:
        return old_start, old_end
    return old_end + position - new_end, old_end + position - new_end + 1
