"""PII patterns: strict formats that are always reported, and loose formats that produce candidates for a model."""

import ipaddress
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")

# (*SKIP) prevents retrying a failed match inside the same run of characters, where it would fail again.
_STRICT_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"(?: ?@ ?| ?[\[({<]at[\])}>] ?| at )"
_DOT = r"(?:\.| ?[\[({<]dot[\])}>] ?| dot )"
_LOOSE_DOMAIN = re.compile(
    rf"{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,8}}", re.IGNORECASE
)
_LOOSE_MAILBOX = re.compile(r"(?<![\w.%+-])[\w.%+-]+\Z")
_IPV6_CANDIDATE = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
)
_DIGIT_GROUP = re.compile(r"[0-9](?<!\w[0-9])[0-9]*+(?!\w)")
_GROUP_SEPARATOR = re.compile(r"\)?[ ./-]?\(?")
_DIGITS = re.compile(r"[0-9]+")
_DATE = re.compile(
    r"\b(?:(?:19|20)\d\d[-./][01]?\d[-./][0-3]?\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d)\b"
)
_YEAR = re.compile(r"(?:19|20)\d\d")
_MAX_GROUPS, _MAX_DIGITS, _CONTEXT = 7, 19, 28

# Prefilter: every strict span and candidate contains a match for this pattern, so texts without one can be skipped.
# Arrow evaluates the pattern and its \w is ASCII-only, so \S is used to match domain characters.
TRIGGER = rf"[0-9@]|:[A-Fa-f]*:|(?i:{_AT}(?:\S+{_DOT})+\S)"

# Cue words for each kind of PII, followed by cue words and units that indicate non-PII numbers.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "correo", "courriel"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
OTHER_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "id",
    "serial",
    "total",
    "timestamp",
    "ref",
    "no",
)
UNITS = ("EUR", "USD", "€", "$", "km", "kg", "bytes", "ms", "%")

_CUE_PATTERNS = {
    kind: re.compile(rf"\b(?:{'|'.join(words)})\b\D*\Z") for kind, words in CUES.items()
}
_OTHER_CUE_PATTERN = re.compile(rf"\b(?:{'|'.join(OTHER_CUES)})\W*\Z")


class Span(NamedTuple):
    """A labelled text span [`start`, `end`), with offsets in code points."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind's strict pattern that also pass validation."""
    return [
        Span(kind, *match.span())
        for kind in (KINDS if "@" in text else KINDS[1:])
        for match in _STRICT_PATTERNS[kind].finditer(text)
        if _is_valid(kind, match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and most are false positives."""
    for match in _LOOSE_DOMAIN.finditer(text):
        if mailbox := _LOOSE_MAILBOX.search(
            text, max(match.start() - 64, 0), match.start()
        ):
            yield Span("email", mailbox.start(), match.end())
    if ":" in text:
        yield from (
            Span("ip", *match.span()) for match in _IPV6_CANDIDATE.finditer(text)
        )
    recent_groups: deque[tuple[int, int]] = deque(maxlen=_MAX_GROUPS)
    for group in _DIGIT_GROUP.finditer(text):
        if recent_groups and not _GROUP_SEPARATOR.fullmatch(
            text, recent_groups[0][1], group.start()
        ):
            recent_groups.clear()
        recent_groups.appendleft(group.span())
        n_digits = 0
        for n_groups, (start, end) in enumerate(recent_groups, 1):
            n_digits += end - start
            if (
                n_groups == 4
                and n_digits <= 12
                and text.count(".", start, group.end()) == 3
            ):
                yield Span("ip", start, group.end())
            if 13 <= n_digits <= _MAX_DIGITS:
                yield Span("card", start, group.end())
            if 7 <= n_digits <= 15:
                yield Span(
                    "phone",
                    start - (text[start - 1 : start] in ("+", "(")),
                    group.end(),
                )


def features(text: str, span: Span) -> list[int]:
    """Extract small integer features describing a candidate's format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT, 0) : span.start].lower()
    after = text[span.end : span.end + _CONTEXT]
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    sizes = [len(group) for group in groups]
    suffix = re.split(r"\W", value)[-1]
    return [
        KINDS.index(span.kind),
        len(value),
        len(digits),
        len(set(digits)),
        len(groups),
        *(sizes[0], sizes[len(sizes) > 1], sizes[-1], min(sizes), max(sizes)),
        *(value.count(separator) for separator in " .-/:@"),
        _classify_character(value[0]),
        value.count("(") != value.count(")"),
        int(digits[:1] or 0),
        passes_luhn(digits),
        span.kind == "ip" and _is_ip_address(value),
        bool(_DATE.search(before[-8:] + value + after[:8])),
        sum(bool(_YEAR.fullmatch(group)) for group in groups),
        len(suffix) * suffix.isalpha(),
        " at " in value.lower(),
        "dot" in value.lower(),
        *(
            _classify_character(neighbour)
            for neighbour in (before[-1:], before[-2:-1], after[:1], after[1:2])
        ),
        bool(_CUE_PATTERNS[span.kind].search(before)),
        bool(_OTHER_CUE_PATTERN.search(before)),
        after.lstrip().startswith(UNITS),
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    digits = "".join(_DIGITS.findall(value))
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        return 16 <= len(digits) <= _MAX_DIGITS and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _classify_character(character: str) -> int:
    """Return 0 for whitespace or empty, 1 for letters, 3-10 for digit separators, 12 for digits and 2 otherwise."""
    if not character.strip():
        return 0
    return (
        1
        if character.isalpha()
        else 12 if character.isdigit() else 3 + ",:.)(+/-".find(character)
    )
