"""Transliterate names from any script to ASCII.

Latin, Cyrillic and Greek are mapped letter by letter using lookup tables. Other scripts use a
fallback that is deterministic but rarely matches the box score spelling. Other alphabets and
syllabaries are transliterated from their Unicode character names. A letter with no phonetic name,
such as a Chinese character, is encoded as its code point to avoid collisions between players.
"""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from rimcast.functions.names import ASCII_REPLACEMENTS, plain_spelling

# "character:ASCII" pairs. Uppercase letters are derived from the lowercase entries unless listed.
_LATIN = "œ:oe þ:th ð:d ı:i ħ:h ŋ:ng ə:a"
_CYRILLIC = (
    "а:a б:b в:v г:g д:d е:e ж:zh з:z и:i й:i к:k л:l м:m н:n о:o п:p р:r с:s т:t у:u ф:f х:kh "
    "ц:ts ч:ch ш:sh щ:shch ъ:' ы:y ь:' э:e ю:iu я:ia ѐ:ie ё:io ђ:dj ѓ:gj є:ie ѕ:dz і:i ї:yi ј:j "
    "љ:lj њ:nj ћ:tsh ќ:kj џ:dzh ґ:g'"
)
_GREEK = (
    "α:a β:b γ:g δ:d ε:e ζ:z η:e θ:th ι:i κ:k λ:l μ:m ν:n Ξ:Ks ξ:x ο:o π:p ρ:r ς:s σ:s τ:t υ:u "
    "φ:ph χ:kh ψ:ps ω:o"
)
_PUNCTUATION = "ʻ:' ʼ:' ‐:- –:- —:- ‘:' ’:' “:\" ”:\""
_ASCII_MAP = ASCII_REPLACEMENTS | dict(
    pair.split(":") for pair in f"{_LATIN} {_CYRILLIC} {_GREEK} {_PUNCTUATION}".split()
)

# Scripts whose characters are named after the syllable they represent.
_SYLLABARIES = (
    "HANGUL",
    "HIRAGANA",
    "KATAKANA",
    "ETHIOPIC",
    "CHEROKEE",
    "CANADIAN",
    "YI",
)
_PHONETIC_NAME = re.compile(
    r"(?:LETTER|SYLLABLE|SYLLABICS|CHARACTER|VOWEL SIGN) (?:.*[ -])?([A-Z]+)$"
)
_ONSET = re.compile(r"[^aeiou]+|.")


def _get_phonetic_name(character: str) -> str:
    """Return the phonetic value from a character's Unicode name, or "" if it has none."""
    name = unicodedata.name(character, "").split(" WITH ")[0]
    match = _PHONETIC_NAME.search(name)
    if not match:
        return ""
    word = match[1].lower()
    return word if name.startswith(_SYLLABARIES) else _ONSET.match(word)[0]


def _transliterate_char(character: str) -> str:
    if character.isascii():
        return character
    if character in _ASCII_MAP:
        return _ASCII_MAP[character]
    if character.lower() != character:
        return "".join(map(_transliterate_char, character.lower())).capitalize()
    is_syllable = unicodedata.name(character, "").startswith(_SYLLABARIES)
    if unicodedata.decomposition(character) and not is_syllable:
        return "".join(
            map(_transliterate_char, unicodedata.normalize("NFKD", character))
        )
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category in ("Ll", "Lo"):
        return _get_phonetic_name(character) or f"u{ord(character):04x}"
    return (
        _get_phonetic_name(character)
        if category[0] == "M"
        else " " if category[0] in "PZ" else ""
    )


@pandas_udf(StringType())
def ascii_spelling(names: pd.Series) -> pd.Series:
    """Transliterate names to ASCII. Matches ``plain_spelling`` whenever that returns ASCII."""
    names = names.astype("string").str.normalize("NFC")
    char_map = {
        character: _transliterate_char(character) for character in set(names.str.cat())
    }
    return names.str.translate(str.maketrans(char_map))


def needs_fallback(name: Column) -> Column:
    """Return whether a name has an unmapped letter, which makes its transliteration approximate."""
    mapped_letters = "".join(
        letter + letter.upper() for letter in _ASCII_MAP if letter.isalpha()
    )
    return plain_spelling(name).rlike(rf"[\p{{L}}&&[^A-Za-z{mapped_letters}]]")
