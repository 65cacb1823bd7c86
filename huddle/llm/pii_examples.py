"""Synthetic annotated sentences for training the PII model when no labeled data is available.

All values are generated randomly from templates, so no real personal data is used. In a template, ``#`` is a digit,
``?`` a letter, ``%`` a hexadecimal digit, and a trailing ``!`` the Luhn check digit.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.pii_candidates import luhn_sum
from huddle.llm.spans import bind

_NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "It is ",
    "see (",
    "Note: ",
    "here | ",
    "Thanks.\n",
)
_NON_PII_PREFIXES = (
    "Order ",
    "invoice no. ",
    "serial: ",
    "build ",
    "ISBN ",
    "tracking number ",
    "Total: $",
    "ticket #",
)
_SUFFIXES = ("", ".", " today.", ", thanks", ") and so on", "\nNext line", " | more")

_PII_PREFIXES = {
    "email": ("Email: ", "write to ", "contact "),
    "ip": ("client ", "login from ", "IP address: "),
    "card": ("Card number: ", "my visa is ", "credit card "),
    "phone": ("Phone: ", "call me on ", "Tel. ", "mobile "),
    "national_id": ("SSN: ", "social security number "),
    "iban": ("IBAN ", "transfer it to "),
    "birth_date": ("born on ", "DOB: ", "date of birth "),
}

# Templates that count as PII without a context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "????? [at] ?????? [dot] com",
        "???.????(at)?????(dot)org",
        "???? at ????? dot net",
        "???ü?@??????.de",
        "?? [At] ????.com",
        "???????(at)???.?????????.org",
    ),
    "ip": (
        "2001:%%%:%%%%:%%:%%%%:%%%:%%%%:%%%%",
        "2a0%:%%%%:%%%::%%%%",
        "2001:%%%::%%%%:%%%:%%%%",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###.####.####.###!",
        "37##-######-####!",
        "4###########!",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ### ######",
        "+# (###) ###-####",
        "0# ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##ABCD##############",
        "FR#########################",
    ),
}

# Templates that count as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": (
        "?? at ????.com",
        "???? at ???????.org",
        "???? at ???.??????.net",
        "????????? at ????????????.com",
    ),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "phone": ("##########", "###-####", "0### #######", "0##/#######"),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("19##-0#-1#", "1#/0#/19##", "2#.0#.20##"),
}

# Templates that match the candidate generators but are never PII.
_HARD_NEGATIVE_TEMPLATES = (
    "1#:3#:0#",
    "19## - 20##",
    "19##-20##",
    "#.#.#.####",
    "1##.##.1##.##",
    "2##.1##.###.###",
    "# ### ### ###",
    "#####.####",
    "978-#-###-#####-#",
    "## ## ### # ##",
    "16###########",
    "000-000-0000",
    "0000 0000 0000 0000",
    "??????@#.##.#",
    "???-###-###-####-??",
    "20##-0#-1# 1#:3#:0#",
    "AB##CDEF####",
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate sentences as ``text``, each labeled with its PII ``spans`` (``start``, ``end``, ``kind``)."""
    specs = [
        _build_template_spec(kind, templates, _PII_PREFIXES[kind] + _NEUTRAL_PREFIXES)
        for kind, templates in _UNAMBIGUOUS_TEMPLATES.items()
    ]
    specs += [
        _build_template_spec(kind, templates, _PII_PREFIXES[kind])
        for kind, templates in _AMBIGUOUS_TEMPLATES.items()
    ]
    specs += [
        _build_template_spec(None, templates, _NEUTRAL_PREFIXES + _NON_PII_PREFIXES)
        for templates in _AMBIGUOUS_TEMPLATES.values()
    ]
    specs += [
        _build_template_spec(None, _HARD_NEGATIVE_TEMPLATES, prefixes)
        for prefixes in (_NEUTRAL_PREFIXES, _NEUTRAL_PREFIXES, _NON_PII_PREFIXES)
    ]
    specs += [
        _build_template_spec(
            None, ("###-###-####", "###-##-####", "###.###.####"), _NON_PII_PREFIXES
        )
    ]

    def choose(options: Column, *salt: Column | str) -> Column:
        return options[
            F.pmod(
                F.xxhash64("id", F.lit(seed), *map(F.lit, salt)), F.size(options)
            ).cast("int")
        ]

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = F.when(char == "#", string.digits).when(
            char == "?", string.ascii_lowercase
        )
        return choose(
            F.split(
                alphabet.when(char == "%", string.hexdigits[:16]).otherwise(char), ""
            ),
            index,
        )

    def with_check_digit(value: Column) -> Column:
        check_digit = F.pmod(
            -luhn_sum(F.concat(F.regexp_replace(value, r"\D", ""), F.lit("0"))),
            F.lit(10),
        )
        return F.replace(value, F.lit("!"), check_digit.cast("string"))

    sampled = spark.range(num_examples).select(
        "id", F.inline(F.array(choose(F.array(*specs), "recipe")))
    )
    rendered = F.array_join(
        F.transform(F.split(choose(F.col("layouts"), "layout"), ""), fill_placeholder),
        "",
    )
    parts = sampled.withColumns(
        {
            "lead": choose(F.col("leads"), "lead"),
            "value": bind(rendered, with_check_digit),
        }
    )
    start = F.length("lead").alias("start")
    end = (F.length("lead") + F.length("value")).alias("end")
    return parts.select(
        F.concat("lead", "value", choose(F.lit(list(_SUFFIXES)), "ending")).alias(
            "text"
        ),
        F.filter(
            F.array(F.struct(start, end, "kind")), lambda s: s["kind"].isNotNull()
        ).alias("spans"),
    )


def _build_template_spec(
    kind: str | None, templates: Sequence[str], prefixes: Sequence[str]
) -> Column:
    """Build a struct of a PII kind, its templates and its prefixes.

    Each list is passed as one delimited string because every literal requires a JVM call.
    """
    fields = {"layouts": templates, "leads": prefixes}
    arrays = (
        F.split(F.lit("\t".join(values)), "\t").alias(name)
        for name, values in fields.items()
    )
    return F.struct(F.lit(kind).cast("string").alias("kind"), *arrays)
