"""Generates synthetic PII training examples for a corpus that has no annotations.

Random PII values and hard negatives are inserted into passages sampled from the corpus. All
inserted values are synthetic. Real annotations can supplement or replace these examples.
"""

import re
from itertools import cycle, islice
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, substring

from tillwise.llm.pii_candidates import (
    NEGATIVE_CUES,
    CUES,
    UNITS,
    iban_remainder,
    passes_luhn,
)
from tillwise.llm.tables import sample_by_hash, sanitized_text
from tillwise.runtime.small_tables import local_table

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# In the templates below, each placeholder expands to one of its values, and * to a random name.
_PLACEHOLDERS = {
    "#": digits,
    "!": digits[2:],
    "%": "0123456789abcdef",
    "^": ascii_uppercase,
    "~": [str(octet) for octet in range(256)],
    "&": ["com", "org", "net", "edu", "de", "fr", "es"],
}
_PII_TEMPLATES = {
    "email": [
        "* at * dot &",
        "*.* at * dot &",
        "* dot * at * dot &",
        "* AT * DOT &",
        "*[at]*[dot]&",
        "* [at] * [dot] &",
        "*(at)*.&",
        "*.* (at) *.&",
        "*## {at} *.*.&",
        "* @ *.&",
        "*@*[.]&",
    ],
    "ip": [
        "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2%%%:%%%:%%:%:%%%%:%%%:%%:%%%%",
        "2%%%:%%%::%",
        "2%%%:%%%::%%%%:%%%:%%%%",
        "fe80::%%%:%%%%:%%%%:%%%%",
        "~[.]~[.]~[.]~",
        "~.~.~[.]~",
    ],
    "card": [
        "37## ###### #####",
        "34##-######-#####",
        "37#############",
        "36## ###### ####",
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "################",
    ],
    "phone": [
        "(!##) !##-####",
        "(!##)!##-####",
        "!##-!##-####",
        "!##.!##.####",
        "1-!##-!##-####",
        "!## !## ####",
        "0!# #### ####",
        "07### ######",
        "0! ## ## ## ##",
        "0!.##.##.##.##",
        "0!#/#######",
        "0044 !# #### ####",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE00 #### #### #### #### ##",
        "GB00 ^^^^ #### #### #### ##",
        "ES00####################",
        "FR00 #### #### #### #### #### ###",
        "NL00^^^^##########",
    ],
}
# Formats that count as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ["!#########", "0##########", "!##-####", "!## ### ###"],
    "national_id": ["#########", "### ## ####"],
}
_HARD_NEGATIVE_TEMPLATES = [
    # Dates and times
    "20##-0#-1#",
    "1#/0#/20##",
    "0#.0#.19##",
    "20##-0#-2# 1#:3#:4#",
    "19##-20##",
    "19## 19## 20## 20##",
    "16########",
    "17###########",
    # Amounts, coordinates and versions
    "!# ### ###",
    "! ### ### ###",
    "!.###.###",
    "#.#######",
    "!#.###### !#.######",
    "!# !# !# !# !# !#",
    "#.#.!###.###",
    "9##.~.4##.~",
    # Book, order and serial numbers
    "978-#-###-#####-#",
    "978##########",
    "0-###-#####-#",
    "#######",
    "########",
    "##############",
    "#####-####",
    "###-#######-#######",
    "^^##^^^#####^",
    "^^## #### ####",
    # Prose and web addresses
    "* at *.*",
    "* at *.&",
    "* at www.*.&",
]

_PASSAGE_LENGTH = 120


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, max_passages: int = 500, seed: int = 42
) -> DataFrame:
    """Generate ``count`` annotated examples from up to ``max_passages`` passages of ``docs``.

    Passages containing a digit or an at sign are excluded because they may contain real PII.
    """
    passage_col = substring(
        "text", (length("text") / 2).cast("int"), _PASSAGE_LENGTH
    ).alias("passage")
    sample = sample_by_hash(
        docs.select(sanitized_text()).select(passage_col), max_passages, seed
    )
    safe_passages = [
        text for text in sample["passage"].to_pylist() if not re.search("[0-9@]", text)
    ]
    rng = Random(seed)
    passages = islice(cycle(safe_passages or [""]), count)
    return local_table(
        docs.sparkSession,
        (_generate_example(rng, text) for text in passages),
        ANNOTATED_SCHEMA,
    )


def _generate_example(
    rng: Random, passage: str
) -> tuple[str, list[tuple[str, int, int]]]:
    kind, cue, value, unit = _sample_value_with_context(rng)
    words = passage.split()
    insert_at = rng.randint(0, len(words))
    prefix = " ".join(
        [*words[:insert_at], cue + rng.choice([" ", ": ", " no. "]) if cue else ""]
    )
    suffix = (f" {unit}" if unit else "") + rng.choice([" ", " ", ". ", ", ", "\n"])
    spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return prefix + value + suffix + " ".join(words[insert_at:]), spans


def _sample_value_with_context(rng: Random) -> tuple[str | None, str, str, str]:
    """Sample (kind, preceding cue, value, trailing unit). The kind is None for a hard negative."""

    def maybe_sample_word(words: str, prob: float) -> str:
        return rng.choice(words.split()) if rng.random() < prob else ""

    draw = rng.random()
    if draw < 0.45:
        kind = rng.choice([*_PII_TEMPLATES, "phone"])
        value = _fill_template(rng, rng.choice(_PII_TEMPLATES[kind]))
        # 16-digit numbers count as cards even if mistyped; other lengths must pass the Luhn check.
        if kind != "card" or len(re.findall("[0-9]", value)) != 16:
            value = _with_check_digits(kind, value)
        return kind, maybe_sample_word(CUES[kind], 0.5), value, ""
    if draw < 0.5:
        return (
            None,
            maybe_sample_word(NEGATIVE_CUES, 1),
            _fill_template(rng, "#" * rng.choice([10, 16])),
            "",
        )
    if draw < 0.63:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        value = _fill_template(rng, rng.choice(_AMBIGUOUS_TEMPLATES[kind]))
        if cue := maybe_sample_word(CUES[kind], 0.5):
            return kind, cue, value, ""
    else:
        value = _fill_template(rng, rng.choice(_HARD_NEGATIVE_TEMPLATES))
    return (
        None,
        maybe_sample_word(NEGATIVE_CUES, 0.4),
        value,
        maybe_sample_word(UNITS, 0.2),
    )


def _fill_template(rng: Random, template: str) -> str:
    filled = "".join(rng.choice(_PLACEHOLDERS.get(char, char)) for char in template)
    return re.sub(
        r"\*",
        lambda _: "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 10))),
        filled,
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        payload = re.sub(r"\D", "", value[:-1])
        return value[:-1] + next(
            digit for digit in digits if passes_luhn(payload + digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value
