"""SQL expressions that extract candidate PII spans and compute their classifier features.

The patterns use possessive quantifiers and lookbehinds so that matching runs in linear time and
cannot overflow the stack on long runs of letters or digits.
"""

from typing import NamedTuple

from tickerloom.llm.array_sql import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# English, German, French and Spanish keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": ("mail", "email", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "address", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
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
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "key",
        "secret",
        "password",
        "bearer",
        "passwort",
        "contraseña",
    ),
}

# Keywords that typically precede numbers and codes that are not PII.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "sku",
        "part",
        "total",
        "version",
    ),
    *("build", "commit", "checksum", "sha", "md5", "rechnung", "facture", "pedido"),
)

_CONTEXT_CHARS = 32
_DIGIT_COUNT = "regexp_count(c.value, '[0-9]')"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IS_IPV4 = rf"c.value RLIKE r'\A{_OCTET}(?:\.{_OCTET}){{3}}\z'"
_PASSES_LUHN = f"""({_DIGIT_COUNT} BETWEEN 12 AND 19 AND aggregate(
    transform(reverse(regexp_extract_all(c.value, '[0-9]', 0)), (d, i) -> int(d) * (1 + i % 2)),
    0L, (total, d) -> total + d % 10 + d div 10) % 10 = 0)"""
_PASSES_MOD_97 = """(c.value RLIKE '^[A-Z]{2}[0-9]{2}[ A-Z0-9]{8,40}$' AND aggregate(
    regexp_extract_all(substr(c.value, 5) || left(c.value, 4), '[^ ]', 0),
    0, (rest, x) -> (rest * IF(x > '9', 100, 10) + int(conv(x, 36, 10))) % 97) = 1)"""


class CandidateGenerator(NamedTuple):
    """A regex pattern, applied only to texts that satisfy the ``gate`` predicate.

    A match ``c`` that satisfies ``certain`` is PII based on its format alone. Other matches of at
    least ``min_length`` characters are passed to the classifier.
    """

    kind: str
    pattern: str
    certain: str = "false"
    gate: str = "has_digit"
    min_length: int = 7


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
        gate="contains(body, '@')",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", certain=_IS_IPV4),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        certain=f"{_DIGIT_COUNT} >= 16 AND {_PASSES_LUHN}",
        min_length=12,
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", certain=f"{_DIGIT_COUNT} BETWEEN 8 AND 15"
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        gate="contains(body, ']') OR contains(body, ')')",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}",
        gate="contains(body, ':')",
    ),
    CandidateGenerator(
        "card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})"
        r"(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
    ),
    # The pattern above can also consume an adjacent number; this one stops at the end of the format.
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9])",
        gate="has_digit AND contains(body, '-')",
    ),
    CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    CandidateGenerator("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+"),
)


def _preceded_by_sql(keywords: tuple[str, ...]) -> str:
    return rf"c.before RLIKE r'(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})'"


def _match_ratio_sql(pattern: str) -> str:
    return f"regexp_count(c.value, '{pattern}') / length(c.value)"


_KIND_KEYWORD_CASES = " ".join(
    f"WHEN '{kind}' THEN {_preceded_by_sql(keywords)}"
    for kind, keywords in CONTEXT_KEYWORDS.items()
)

FEATURES = {
    **{f"is_{kind}": f"c.kind = '{kind}'" for kind in PII_KINDS},
    "length": "length(c.value)",
    "digits": _DIGIT_COUNT,
    "groups": "regexp_count(c.value, '[0-9A-Za-z]+')",
    "first_group": "length(regexp_extract(c.value, '[0-9A-Za-z]+', 0))",
    "last_group": "length(regexp_extract(reverse(c.value), '[0-9A-Za-z]+', 0))",
    "dots": "regexp_count(c.value, '[.]')",
    "hyphens": "regexp_count(c.value, '-')",
    "capitals": _match_ratio_sql("[A-Z]"),
    "changes_of_script": _match_ratio_sql("[0-9]+|[A-Z]+|[a-z]+"),
    "dialled": "c.value RLIKE '^[+(0]'",
    "passes_checksum": f"{_PASSES_LUHN} OR {_PASSES_MOD_97}",
    "own_cue": f"CASE c.kind {_KIND_KEYWORD_CASES} END",
    "harmless_cue": _preceded_by_sql(NON_PII_KEYWORDS),
    "assigned": r"c.before RLIKE r'[=:] ?[\x22\x27]?\z'",
    "glued_before": r"c.before RLIKE r'(?:[\w+]|[0-9][.,:/-])\z'",
    "glued_after": r"c.after RLIKE r'\A(?:[\w@]|[.,:/-][0-9])'",
    "among_numbers": r"c.before RLIKE r'[0-9)] \z' OR c.after RLIKE r'\A [0-9]'",
}

FEATURES_SQL = (
    f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
)


def _matches_sql(generator: CandidateGenerator) -> str:
    """Build SQL for a generator's matches, with their offsets and surrounding context.

    Spark has no function that returns all match offsets, so they are computed as a cumulative sum
    of gap and match lengths.
    """
    pattern = f"r'{generator.pattern}'"
    spans = f"""transform(found, (value, i) -> struct('{generator.kind}' AS kind,
        ends[i] - length(value) AS start, ends[i] AS end, value AS value,
        right(gaps[i], {_CONTEXT_CHARS}) AS before,
        left(gaps[i + 1], {_CONTEXT_CHARS}) AS after))"""
    end_offsets = prefix_scan(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    )
    spans = let("gaps", f"split(body, {pattern})", let("ends", end_offsets, spans))
    flagged_spans = (
        f"transform({spans}, c -> struct(c AS c, {generator.certain} AS certain))"
    )
    candidates = f"filter({flagged_spans}, m -> m.certain OR length(m.c.value) >= {generator.min_length})"
    matches = f"IF({generator.gate}, regexp_extract_all(body, {pattern}, 0), array())"
    return let("found", matches, f"IF(size(found) > 0, {candidates}, array())")


def candidates_sql(projection: str) -> str:
    """Build a SQL array that evaluates ``projection`` for each candidate in the ``text`` column.

    ``projection`` may reference ``certain`` and the struct ``c``, with fields kind, start and end
    (in code points), value, before and after.
    """
    matches = f"concat({', '.join(map(_matches_sql, CANDIDATE_GENERATORS))})"
    matches = let(
        "body", "coalesce(text, '')", let("has_digit", "body RLIKE '[0-9]'", matches)
    )
    projected = f"zip_with(matches.c, matches.certain, (c, certain) -> {projection})"
    return let("matches", matches, projected)
