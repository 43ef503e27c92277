"""Transliterate names so that their Cyrillic and Latin spellings match."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostersync.functions.text import ColumnOrName

# The Russian alphabet in the simplified romanisation common in logins and email addresses, followed by
# the additional letters of Ukrainian/Belarusian, Serbian/Macedonian and Kazakh/Tatar.
_CYRILLIC = {
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя": "a,b,v,g,d,e,e,zh,z,i,y,k,l,m,n,o,p,r,s,t,u,f,kh,ts,ch,sh,shch,,y,,e,yu,ya",
    "ґєіїў": "g,ye,i,yi,u",
    "ђѓѕјљњћќџ": "dj,gj,dz,j,lj,nj,c,kj,dz",
    "әғҗқңөүұһ": "a,g,zh,k,n,o,u,u,h",
}
# Latin letters that Unicode does not decompose into a base letter and a diacritic.
_OTHER_LATIN = {"ßæðøþđħıłŋœə": "ss,ae,d,o,th,d,h,i,l,ng,oe,e"}
_ACCENTED_LATIN = (*range(0xE0, 0x250), *range(0x1E00, 0x1F00))


def _build_transliteration_map() -> dict[str, str]:
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, _ACCENTED_LATIN)
    }
    transliterations = {
        letter: base
        for letter, base in base_letters.items()
        if base.isascii() and base.islower()
    }
    for letters, latin in (_CYRILLIC | _OTHER_LATIN).items():
        transliterations.update(zip(letters, latin.split(","), strict=True))
    return transliterations


def romanise(text: ColumnOrName) -> Column:
    """Lowercase the text and transliterate Cyrillic and accented Latin letters to ASCII."""
    transliterations = _build_transliteration_map()
    single_char_map = {
        letter: latin for letter, latin in transliterations.items() if len(latin) == 1
    }
    result = F.translate(
        F.lower(text), "".join(single_char_map), "".join(single_char_map.values())
    )
    for letter, latin in transliterations.items():
        if letter not in single_char_map:
            result = F.replace(result, F.lit(letter), F.lit(latin))
    return result


def name_words(text: ColumnOrName) -> Column:
    """Split a name into romanised words.

    Hyphens, apostrophes and diacritics are removed; all other non-letters act as delimiters.
    """
    normalised = F.regexp_replace(romanise(text), r"[\p{M}'-]", "")
    return F.regexp_extract_all(normalised, F.lit(r"\p{L}+"), 0)
