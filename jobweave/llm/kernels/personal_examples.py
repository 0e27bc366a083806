"""Labelled training data for the PII model: synthetic values and hard negatives mixed with words from real passages."""

from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_lowercase

from jobweave.llm.kernels.personal_formats import (
    CUES,
    KINDS,
    OTHER_CUES,
    UNITS,
    Span,
    passes_luhn,
)

# Template placeholders: # = digit, N = digit 2-9, B = number 0-255, H = hex group, W = word, T = top-level domain,
# Y = year, M = month, D = day.
PII_FORMATS = {
    "email": (
        "W@W.T",
        "W.##@W#.W.T",
        "Wé@W.T",
        "W @ W.T",
        "W [at] W [dot] T",
        "W(at)W(dot)T",
        "W.W at W dot T",
        "W[at]W.T",
    ),
    "ip": ("B.B.B.B", "H:H:H:H:H:H:H:H", "2001:H::H:H", "fe80::H"),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "6### #### #### ####",
        "37## ###### #####",
        "34#############",
        "36## ###### ####",
        "4############",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+N# N# #### ####",
        "+N# N## #######",
        "+N# N ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-800-N##-####",
        "0N# #### ####",
        "0N## ######",
        "0N#/#######",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "0N-####-####",
        "00N# N## ### ###",
    ),
}
# Ambiguous formats that count as phone numbers only when preceded by a cue word.
CUED_PHONE_FORMATS = ("N##N######", "N##-####", "N## ### ###", "N## N## ####")
HARD_NEGATIVE_FORMATS = (
    "Y-M-D",
    "D.M.Y",
    "M/D/Y",
    "Y-M-D M:D:D",
    "Y-Y",
    "Y Y Y",
    "YMD",
    "YMDMDD",
    "M:D:D",
    "#.#.#",
    "#.##.####.###",
    "N##.N##.###.###",
    "#.#.#.#.#",
    "978-#-####-####-#",
    "978##########",
    "#-###-#####-#",
    "1#########",
    "1############",
    "N.###.###",
    "N ### ###",
    "N## ### ###.##",
    "N#.######",
    "#.##########",
    "N#.#### N#.####",
    "N#######",
    "N####-####",
    "9###############",
    "N###-N###",
    "B B B B B B",
    "## ## ## ## ## ## ## ##",
    "# # # # # # # #",
    "W@#.#.#",
    "W at W.W",
    "W @ N.##",
    "H::W",
    *CUED_PHONE_FORMATS,
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "io", "info")


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic texts with their PII spans. Some values are adjacent, with no words between them."""
    rng = Random(seed)
    for _ in range(count):
        words = (rng.choice(passages).split() if passages else []) or [
            _fill_template("W", rng)
        ]
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            text += "".join(
                f"{word} " for word in rng.choices(words, k=rng.choice((0, 2, 6)))
            )
            kind = rng.choice(KINDS) if rng.random() < 0.5 else None
            prefix, value, suffix = (
                _generate_pii(kind, rng) if kind else _generate_hard_negative(rng)
            )
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += (
                prefix + value + suffix + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
            )
        yield text + " ".join(words[: rng.choice((0, 4, 4))]), spans


def _generate_pii(kind: str, rng: Random) -> tuple[str, str, str]:
    prefix = _sample_cue_prefix(CUES[kind], rng)
    cued_formats = CUED_PHONE_FORMATS if kind == "phone" and prefix else ()
    value = _fill_template(rng.choice(PII_FORMATS[kind] + cued_formats), rng)
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))[:-1]
        value = value[:-1] + next(
            check_digit
            for check_digit in "0123456789"
            if passes_luhn(digits + check_digit)
        )
    return prefix, value, ""


def _generate_hard_negative(rng: Random) -> tuple[str, str, str]:
    value = _fill_template(rng.choice(HARD_NEGATIVE_FORMATS), rng)
    if rng.random() < 0.1:
        _, card, _ = _generate_pii("card", rng)
        value = card[:-1] + str((int(card[-1]) + rng.randint(1, 9)) % 10)
    return (
        _sample_cue_prefix(OTHER_CUES, rng),
        value,
        f" {rng.choice(UNITS)}" * (rng.random() < 0.15),
    )


def _sample_cue_prefix(cues: Sequence[str], rng: Random) -> str:
    return (
        rng.choice(cues) + rng.choice((" ", ": ", ". ", " is "))
        if rng.random() < 0.4
        else ""
    )


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 9),
        "B": lambda: rng.randint(0, rng.choice((20, 255, 255))),
        "H": lambda: f"{rng.getrandbits(16):x}",
        "W": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "Y": lambda: rng.randint(1900, 2040),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "D": lambda: f"{rng.randint(1, 31):02}",
    }
    return "".join(
        str(generators[char]()) if char in generators else char for char in template
    )
