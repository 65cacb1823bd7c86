"""PII candidate detection: strict patterns, high-recall candidate generators, and feature extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from huddle.llm.spans import bind, find_matches, span

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "birth_date")

# Patterns for strict formats. The lookbehinds and possessive quantifiers do not change what is matched. They keep
# matching linear in time and prevent stack overflows on very long runs of characters.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_LOCAL_PART = r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]{1,64}+"
_DOMAIN_PART = r"[\p{L}\d-]{1,63}+"
_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_EMAIL_MIDDLE = rf"(?i){_AT}{_DOMAIN_PART}{_DOT}"

# Candidate generators as (kind, pattern) pairs. The patterns overlap intentionally.
GENERATORS = (
    ("email", rf"(?i){_LOCAL_PART}{_AT}{_DOMAIN_PART}(?:{_DOT}{_DOMAIN_PART}){{1,6}}"),
    ("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"),
    ("card", r"(?<!\d)\d{12,19}(?!\d)"),
    ("card", r"(?<!\d)\d{4}(?:[ .-]\d{4,6}){2,3}(?!\d)"),
    ("phone", r"(?<![\d+])\+?\(?\d[\d ()./-]{5,18}\d(?!\d)"),
    ("phone", r"(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"),
    ("national_id", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
    ("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b"),
    ("birth_date", r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\d)"),
)

# Context keywords that indicate each kind of PII, followed by keywords that indicate non-personal numbers.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|correo|courriel",
    "ip": "ip|ipv6|host|client|login|address",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|dial|telefon|teléfono|téléphone",
    "national_id": "ssn|social security|taxpayer|national id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
}
NON_PII_KEYWORDS = "order|invoice|serial|version|build|isbn|sku|part|tracking|ticket|total|price|timestamp|pages|install"

FEATURES = (
    *(f"is_{kind}" for kind in KINDS),
    "length",
    "digits",
    "distinct_digits",
    "first_digit",
    "first_group",
    "last_group",
    "spaces",
    "dots",
    "dashes",
    "colons",
    "brackets",
    "plus",
    "at_sign",
    "luhn",
    "own_cue",
    "impersonal_cue",
    "joined_before",
    "joined_after",
)


def strict_spans(text: Column) -> Column:
    """Return the sorted spans of the ``STRICT_PATTERNS`` matches that pass validation."""
    valid_matches = F.filter(
        _search_patterns(text, list(STRICT_PATTERNS.items()), text.contains("@")),
        _is_valid,
    )
    return F.sort_array(
        F.transform(valid_matches, lambda match: span(match, match["rank"], KINDS))
    )


def generate_candidates(text: Column) -> Column:
    """Return the ``GENERATORS`` matches as structs of a ``span`` and its ``features``, in ``FEATURES`` order."""

    def to_candidate(match: Column) -> Column:
        features = bind(
            _extract_digits(match["value"]),
            lambda digits: _extract_features(match, digits),
        )
        return F.struct(
            span(match, match["rank"], KINDS).alias("span"), features.alias("features")
        )

    return F.transform(
        _search_patterns(text, GENERATORS, text.rlike(_EMAIL_MIDDLE)), to_candidate
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. The sum is a multiple of 10 for a valid card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _search_patterns(
    text: Column, patterns: Sequence[tuple[str, str]], may_have_email: Column
) -> Column:
    """Find pattern matches and tag each with the ``rank`` of its kind. Cheap prefilters skip most texts."""
    ranks = F.lit([KINDS.index(kind) for kind, _ in patterns])

    def search(has_digit: Column) -> Column:
        conditions = [
            may_have_email if kind == "email" else has_digit for kind, _ in patterns
        ]
        return find_matches(text, [pattern for _, pattern in patterns], conditions)

    matches = bind(text.rlike("[0-9]"), search)
    return F.transform(
        matches, lambda match: match.withField("rank", ranks[match["pattern"]])
    )


def _is_valid(match: Column) -> Column:
    def validate(digits: Column) -> Column:
        octets = F.split(match["value"], r"\.")
        has_valid_octets = F.forall(
            octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
        )
        return (
            F.when(match["rank"] == KINDS.index("ip"), has_valid_octets)
            .when(
                match["rank"] == KINDS.index("card"),
                F.length(digits).between(14, 19) & (luhn_sum(digits) % 10 == 0),
            )
            .when(
                match["rank"] == KINDS.index("phone"), F.length(digits).between(10, 15)
            )
            .otherwise(True)
        )

    return bind(_extract_digits(match["value"]), validate)


def _extract_features(match: Column, digits: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def count_chars(chars: str) -> Column:
        return F.length(value) - F.length(F.translate(value, chars, ""))

    keyword_patterns = F.lit(
        [rf"(?iU)\b(?:{CONTEXT_KEYWORDS[kind]})\b" for kind in KINDS]
    )
    features = {
        f"is_{kind}": match["rank"] == rank for rank, kind in enumerate(KINDS)
    } | {
        "length": F.length(value),
        "digits": F.length(digits),
        "distinct_digits": F.least(
            F.size(F.array_distinct(F.split(digits, ""))), F.lit(3)
        ),
        "first_digit": F.coalesce(F.left(digits, F.lit(1)).try_cast("int"), F.lit(-1)),
        "first_group": F.length(F.regexp_extract(value, r"\d+", 0)),
        "last_group": F.length(F.regexp_extract(value, r"\d+$", 0)),
        "spaces": count_chars(" "),
        "dots": count_chars("."),
        "dashes": count_chars("-/"),
        "colons": count_chars(":"),
        "brackets": count_chars("()[]"),
        "plus": count_chars("+"),
        "at_sign": count_chars("@"),
        "luhn": F.length(digits).between(12, 19) & (luhn_sum(digits) % 10 == 0),
        "own_cue": F.rlike(before, keyword_patterns[match["rank"]]),
        "impersonal_cue": before.rlike(rf"(?iU)\b(?:{NON_PII_KEYWORDS})\b|[$€£#] ?$"),
        "joined_before": before.rlike(r"(?:\w|\w[./:-]|[\d)] )\z"),
        "joined_after": after.rlike(r"^(?:\w|[./:-]\w| \d)"),
    }
    return F.array(*(features[name].cast("int") for name in FEATURES))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")
