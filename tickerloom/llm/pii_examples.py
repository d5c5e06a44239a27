"""Synthetic labelled sentences for training the PII detector when no labelled data is available.

All values are random. PII and similar-looking non-PII values are surrounded by filler words, with
or without a context keyword, either alone or side by side as in a table row.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

# Format placeholders: each is replaced with one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

_CARD_FORMATS = (
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
    "#" * 15,
)
_IBAN_FORMATS = ("#" * 18, "#" * 20, "^^^^" + "#" * 14, "#" * 23)
_TOKEN_FORMATS = ("%" * 32, "%" * 40, "%" * 64, "&" * 32, "&" * 40, "*" * 24, "*" * 40)

# Formats that are PII regardless of context.
_DISTINCTIVE_FORMATS = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] ~~~",
        "~~~.~~~~~~(at)~~~~~.~~",
        "~~~~##[at]~~~~[dot]~~~",
    ),
    "ip": (
        "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
        "2001:db8::%%%%:%%%",
        "fe80::%%%:%%%%:%%%%:%%%%",
    ),
    "card": (*_CARD_FORMATS, "####.####.####.####"),
    "phone": (
        *(
            "(!##) !##-####",
            "!##-!##-####",
            "!##.!##.####",
            "0! ## ## ## ##",
            "0!# #### ####",
        ),
        *("(0!#) #### ####", "0!##/#######", "+1 (###) !##-####", "+!# !## ### ###"),
    ),
    "ssn": ("###-##-####",),
    "iban": _IBAN_FORMATS,
    "secret": ("~~_" + "*" * 32, "~~~-" + "*" * 36),
}

# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_FORMATS = {
    "card": _CARD_FORMATS,
    "phone": ("!#########", "!## ### ###", "!##-####", "0!#########"),
    "ssn": ("#########", "### ## ####"),
    "secret": _TOKEN_FORMATS,
}

_NON_PII_FORMATS = (
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/1#/19##",
        "19##-20##",
        "1#:3#:5#",
        "20##-0#-1# 1#:4#:0#",
    ),
    *(
        "!# ### ###",
        "!##.###.###",
        "!####.##",
        "978-#-###-#####-#",
        "1#.#.!###.!##",
        "## ## ## ##",
    ),
    *(
        "9##.###.##.###",
        "1##.1##.1##.1##",
        "##.1##.##.##",
        "19## 19## 20## 20##",
        "+!### ##",
    ),
    *(
        "#" * 8,
        "#" * 12,
        "#" * 13,
        "#" * 14,
        "#" * 18,
        "#" * 22,
        "^^" + "#" * 20,
        "#####-####",
    ),
    *("%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%", "~~~~~-~~~~~~~-~~~~-20##"),
    *("~~~/~~~~~~/~~~~~#/~~~~~~", "~~~~~~_~~~~_~~~~~~~_v#"),
)

# Formats whose boundaries are unambiguous even when adjacent to another number.
_SELF_DELIMITED_FORMATS = (
    *(
        ("phone", "+1 (###) !##-####"),
        ("phone", "(!##) !##-####"),
        ("phone", "!##-!##-####"),
    ),
    *(("ssn", "###-##-####"), ("card", "#" * 16)),
)
_TABLE_ROW_FRACTION = 0.15

_CONTEXT_TEMPLATES = ("{} {}", "{}: {}", "{} no. {}", "{} is {}", '{} = "{}"', "{}={}")


def _fill_template(rng: random.Random, template: str) -> str:
    return "".join(
        rng.choice(_ALPHABETS[char]) if char in _ALPHABETS else char
        for char in template
    )


def _with_luhn_digit(number: str) -> str:
    digits = [int(char) for char in reversed(number[:-1]) if char.isdigit()]
    total = sum(sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits))
    return f"{number[:-1]}{-total % 10}"


def _format_iban(rng: random.Random, account: str) -> str:
    country = rng.choice(("DE", "ES", "FR", "GB"))
    check_digits = (
        98 - int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97
    )
    iban = f"{country}{check_digits:02d}{account}"
    return rng.choice(("", " ")).join(iban[i : i + 4] for i in range(0, len(iban), 4))


def _random_value(rng: random.Random) -> tuple[str | None, str, str | None]:
    """Return a PII kind (``None`` for non-PII), a value and an optional context keyword."""
    draw = rng.random()
    if draw < 0.35:
        kind = rng.choice([*_DISTINCTIVE_FORMATS, "card", "phone"])
        value = _fill_template(rng, rng.choice(_DISTINCTIVE_FORMATS[kind]))
        value = _with_luhn_digit(value) if kind == "card" else value
        value = _format_iban(rng, value) if kind == "iban" else value
        return kind, value, rng.choice([None, rng.choice(CONTEXT_KEYWORDS[kind])])
    kind = rng.choice(list(_AMBIGUOUS_FORMATS))
    value = _fill_template(
        rng, rng.choice(_AMBIGUOUS_FORMATS[kind] if draw < 0.75 else _NON_PII_FORMATS)
    )
    if draw < 0.5:
        return kind, value, rng.choice(CONTEXT_KEYWORDS[kind])
    if draw < 0.75 and kind == "card" and value == _with_luhn_digit(value):
        return None, value, rng.choice(NON_PII_KEYWORDS)
    return None, value, rng.choice([None, None, rng.choice(NON_PII_KEYWORDS)])


def _random_filler_words(rng: random.Random) -> list[str]:
    return [
        _fill_template(rng, "~" * rng.randint(2, 9)) for _ in range(rng.randint(0, 6))
    ]


def _random_table_row(rng: random.Random) -> dict:
    """Generate an example with two or three adjacent, space-separated values."""
    text = "".join(f"{word} " for word in _random_filler_words(rng))
    spans = []
    for _ in range(rng.randint(2, 3)):
        kind, template = rng.choice(
            [rng.choice(_SELF_DELIMITED_FORMATS), (None, rng.choice(_NON_PII_FORMATS))]
        )
        value = (
            _with_luhn_digit(_fill_template(rng, template))
            if kind == "card"
            else _fill_template(rng, template)
        )
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += f"{value} "
    return {"text": text + " ".join(_random_filler_words(rng)), "spans": spans}


def _random_sentence(rng: random.Random) -> dict:
    if rng.random() < _TABLE_ROW_FRACTION:
        return _random_table_row(rng)
    kind, value, keyword = _random_value(rng)
    phrase = value
    if keyword:
        phrase = rng.choice(_CONTEXT_TEMPLATES).format(
            rng.choice((keyword, keyword.title(), keyword.upper())), value
        )
    text = " ".join(
        [
            *_random_filler_words(rng),
            phrase + rng.choice(("", "", ".", ",", "!")),
            *_random_filler_words(rng),
        ]
    )
    start = text.index(value)
    spans = [{"kind": kind, "start": start, "end": start + len(value)}] if kind else []
    return {"text": text, "spans": spans}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Return ``count`` sentences as ``text``, with ground-truth ``spans`` (kind, start, end)."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_random_sentence(rng) for _ in range(count)])
    )
