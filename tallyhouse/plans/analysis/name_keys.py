"""Match keys for company names and addresses, normalized for legal form, word order, case, script and spelling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    length,
    lit,
    lower,
    overlay,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

from tallyhouse.functions.text import null_if_empty

# Stop words that give a company's legal form rather than its identity: full forms first, then abbreviations.
LEGAL_FORMS = [
    "общество с ограниченной ответственностью",
    "(?:открытое |закрытое |публичное |непубличное )?акционерное общество",
    "индивидуальный предприниматель",
    "limited liability company",
    "(?:open |closed |public )?joint stock company",
    *"ооо оао зао пао ао ип артель ooo oao zao pao ao artel ltd llc jsc plc inc co company limited trading".split(),
]
# Address stop words: office or apartment numbers, which are recorded inconsistently, and town, street and house labels.
ADDRESS_MARKERS = [
    "(?:оф|офис|кв|пом|of|ofis|kv|office|suite|apt) ?[0-9]+",
    *"г город ул улица д дом g gorod ul ulitsa ulica d dom street st".split(),
]

# Russian-to-Latin transliteration table. The hard and soft signs are dropped.
ROMANIZATION = dict(
    zip(
        "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
        "a,b,v,g,d,e,e,zh,z,i,i,k,l,m,n,o,p,r,s,t,u,f,h,c,ch,sh,shch,,i,,e,iu,ia".split(
            ","
        ),
        strict=True,
    )
)
# Spellings that vary between romanization systems, mapped to their canonical form.
SPELLING_NORMALIZATIONS = {
    "kh": "h",
    "ts": "c",
    "x": "ks",
    "w": "v",
    "y": "i",
    "j": "i",
    "io": "e",
    "ie": "e",
}


def tokenize_for_matching(column: str, stop_patterns: list[str]) -> Column:
    """Split text into tokens with a canonical Latin spelling, dropping words that match ``stop_patterns``."""
    cleaned = regexp_replace(
        translate(lower(column), "'’ʹ", ""), r"[^\p{L}\p{N}]+", " "
    )
    filtered = regexp_replace(
        cleaned, f"(?<![^ ])(?:{'|'.join(stop_patterns)})(?![^ ])", ""
    )
    single_char_map = {
        letter: latin for letter, latin in ROMANIZATION.items() if len(latin) == 1
    }
    replacements = {
        letter: latin for letter, latin in ROMANIZATION.items() if len(latin) != 1
    }
    normalized = translate(
        filtered, "".join(single_char_map), "".join(single_char_map.values())
    )
    for variant, canonical in (replacements | SPELLING_NORMALIZATIONS).items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return split(trim(regexp_replace(normalized, r"(\p{L})(?=\1)", "")), " +")


def name_key(name: str) -> Column:
    """Return the match key for a company name, or null if it is empty after normalization."""
    return null_if_empty(
        concat_ws("", sort_array(tokenize_for_matching(name, LEGAL_FORMS)))
    )


def address_key(address: str) -> Column:
    """Return the match key for an address: its sorted, distinct tokens as a string, or null if there are none."""
    return null_if_empty(
        _join_distinct_tokens(tokenize_for_matching(address, ADDRESS_MARKERS))
    )


def deletion_variants(key: Column) -> Column:
    """Return the key and all of its single-letter deletions. Keys that differ by one typo share a variant.

    Digits are never deleted, because house numbers such as 1 and 11 are different addresses, not typos.
    """

    def delete_letter_at(pos: Column) -> Column:
        is_letter = substring(key, pos, 1).rlike(r"\p{L}")
        return when(
            is_letter, _join_distinct_tokens(split(overlay(key, lit(""), pos, 1), " "))
        ).otherwise(key)

    return array_distinct(
        transform(sequence(lit(1), length(key) + 1), delete_letter_at)
    )


def _join_distinct_tokens(tokens: Column) -> Column:
    return concat_ws(" ", sort_array(array_distinct(tokens)))
