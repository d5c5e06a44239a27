"""Normalize company names and contact details so that spelling variants match."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.text import empty_to_null

# Cyrillic letters and their ISO 9 transliterations, without diacritics.
_CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщыэюя"
_LATIN = "abvgdeezzijklmnoprstufhccssyeua"

# Legal suffixes that may be present or absent across listings of the same company.
_LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "corporation",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "ltd",
    "plc",
    "pty",
)

# Maps accented Latin letters to their ASCII base letters.
_ACCENT_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x180))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def normalize_words(text: Column | str) -> Column:
    """Lowercase, transliterate Cyrillic and strip accents and punctuation; return null if empty."""
    transliterated = F.translate(
        F.lower(text),
        _CYRILLIC + "".join(_ACCENT_MAP),
        _LATIN + "".join(_ACCENT_MAP.values()),
    )
    cleaned = F.regexp_replace(transliterated, r"[./']", "")
    return empty_to_null(F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{M}\p{N}]+", " ")))


def strip_share_class(name: Column | str) -> Column:
    """Drop a trailing share class, written as ``"B"`` or ``Class B``."""
    return F.regexp_replace(name, r'(?i) (?:"[a-z]"|class [a-z]) *\z', "")


def strip_legal_form(words: Column | str) -> Column:
    """Drop all legal suffixes from :func:`normalize_words` output, in one pass from the end."""
    reversed_forms = "|".join(form[::-1] for form in _LEGAL_FORMS)
    return F.reverse(
        F.regexp_replace(F.reverse(words), rf"\A(?:(?:{reversed_forms}) )++", "")
    )


def extract_host(website: Column | str) -> Column:
    """Extract the host from a URL, without ``www.``; return null if there is none."""
    pattern = r"\A(?:[a-z]+://)?(?:www\.)?([^/?#]*)"
    return empty_to_null(F.regexp_extract(F.lower(F.trim(website)), pattern, 1))


def extract_phone_digits(phone: Column | str) -> Column:
    """Extract the digits from a phone number; return null if there are none."""
    return empty_to_null(F.regexp_replace(phone, r"\D", ""))
