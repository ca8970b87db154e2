"""Candidate span generation and feature extraction for PII detection.

All patterns are written to run in linear time and without recursion, even on very long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.common.expressions import let, prefix_scan, safe_divide

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_CONTEXT_CHARS = 32
# Texts that do not match this pattern have no candidates, so the generators are skipped.
_PREFILTER_PATTERN = r"[0-9@:=\[({]|AKIA"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return product % 10 + (product > 9).cast("int")

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


def _is_card(value: Column) -> Column:
    return let(_extract_digits(value), _passes_luhn)


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\[?\.\]?"),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    has_iban_format = value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{10,40}$")
    return F.when(
        has_iban_format, F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1
    ).otherwise(False)


@dataclass(frozen=True)
class CandidateGenerator:
    """Emits the leftmost, non-overlapping matches of ``pattern``. Matches that pass ``certain`` bypass the model."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: F.lit(False)


_AT = r"(?: ?[\[({](?i:at)[\])}] ?| @ )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email", rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++"
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}"),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!\w)"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+.-])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,8}"
        r"(?:[ -][0-9]{2,4}\b(?!\.[0-9])|\.[0-9]{2,4}\b){0,3}(?<=[0-9 ()./-]{7})(?!\w)",
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=AKIA|[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+"
    ),
    CandidateGenerator(
        "secret", r"""(?<=[:=]|[:=] |[:=]["']|[:=] ["'])[^\s"':=]{8,}+"""
    ),
)

# Context keywords that signal each kind of PII, and keywords that signal a non-PII number or code.
_CUES = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|ipv[46]|host|server|address|client|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|t[eé]l[eé]phone|tel[eé]fono",
    "national_id": "ssn|social security|taxpayer|tax id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|secret|password|passwd|pwd|key|apikey|bearer|auth|credentials?",
}
_NON_PII_CUES = (
    "version|release|build|order|invoice|isbn|sku|serial|tracking|part|ref|page|pages|section|date|year|time|total|"
    "price|score|commit|checksum|hash|digest|sha[0-9]*|md5|uuid|file|path|url"
)

#: Features that count pattern matches in a candidate's value, or in the context before or after it.
_PATTERN_FEATURES = {
    "digits": ("value", "[0-9]"),
    "digit_groups": ("value", "[0-9]+"),
    "upper_case": ("value", "[A-Z]"),
    "beyond_hexadecimal": ("value", "[G-Zg-z]"),
    "dots": ("value", r"\."),
    "dashes": ("value", "-"),
    "spaces": ("value", " "),
    "colons": ("value", ":"),
    "slashes": ("value", "/"),
    "brackets": ("value", r"[\[({]"),
    "long_hexadecimal_groups": ("value", "[0-9A-Fa-f]{3}:"),
    "dialling_start": ("value", r"^(?:\+|\(?0)"),
    "phone_shape": ("value", r"(?:\([0-9]{3}\) ?|^[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$"),
    "date_shape": ("value", r"^(?:19|20)[0-9]{2}[./-]|[./-](?:19|20)[0-9]{2}$"),
    "key_prefix": ("value", "^(?:AKIA|AIza|gh[pousr]_|[sp]k[_-]|xox[abp]-)"),
    "assigned": ("before", r"""[:=] ?["']?$"""),
    "quoted": ("after", r"""^["']"""),
    "harmless_cue": (
        "before",
        rf"(?i)(?<![a-z])(?:{_NON_PII_CUES})(?![a-z])\W*(?:\w+\W+)?$",
    ),
    "number_before": ("before", "[0-9][ .,-]?$"),
    "number_after": ("after", "^[ .,-]?[0-9]"),
}

FEATURES = (*_PATTERN_FEATURES, *KINDS, "length", "digit_share", "cue", "well_formed")


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators. Candidates may overlap.

    Each has ``kind``, ``start`` and exclusive ``end`` in code points, ``certain``, the matched ``value``, and the
    context immediately ``before`` and ``after`` it.
    """
    matches = F.array_compact(
        F.array(*(_matches(text, generator) for generator in GENERATORS))
    )
    return F.coalesce(
        F.when(
            text.rlike(_PREFILTER_PATTERN),
            F.flatten(F.transform(matches, _locate_matches)),
        ),
        F.array(),
    )


def _matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches and the gaps around them, or null if nothing matches."""

    def with_gaps(values: Column) -> Column:
        matches = F.struct(
            F.lit(generator.kind).alias("kind"),
            values.alias("values"),
            F.transform(values, generator.certain).alias("certain"),
            F.split(text, generator.pattern).alias("gaps"),
        )
        return F.when(F.size(values) > 0, matches)

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), with_gaps)


def _locate_matches(found: Column) -> Column:
    """Derive offsets and context from the gaps between matches, since seeking in a string takes linear time."""
    values, gaps = found["values"], found["gaps"]

    def build_candidates(ends: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                found["kind"].alias("kind"),
                (ends[index + 1] - F.length(value)).alias("start"),
                ends[index + 1].alias("end"),
                found["certain"][index].alias("certain"),
                value.alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    segment_lengths = F.transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return let(
        let(segment_lengths, lambda lengths: prefix_scan(lengths, add)),
        build_candidates,
    )


def extract_features(candidate: Column) -> Column:
    """Compute the :data:`FEATURES` of a candidate from :func:`find_candidates` as an array of doubles."""
    kind = candidate["kind"]
    value = candidate["value"]

    def select_by_kind(checks: dict[str, Column]) -> Column:
        return F.coalesce(
            *(F.when(kind == name, check) for name, check in checks.items()),
            F.lit(False),
        )

    def has_preceding_cue(cues: str) -> Column:
        return candidate["before"].rlike(
            rf"(?iu)(?<![a-z])(?:{cues})(?![a-z])\W*(?:\w+\W+){{0,3}}$"
        )

    features = [
        *(
            F.regexp_count(candidate[field], F.lit(pattern))
            for field, pattern in _PATTERN_FEATURES.values()
        ),
        *(kind == name for name in KINDS),
        F.length(value),
        safe_divide(F.length(_extract_digits(value)), F.length(value)),
        select_by_kind({name: has_preceding_cue(cues) for name, cues in _CUES.items()}),
        select_by_kind(
            {
                "card": _is_card(value),
                "ip": _is_ipv4(value),
                "phone": _is_phone(value),
                "iban": _is_iban(value),
            }
        ),
    ]
    return F.array(*(feature.cast("double") for feature in features))
