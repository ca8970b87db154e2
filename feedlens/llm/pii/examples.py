"""Synthetic annotated sentences for training a PII detector when the corpus has no annotations.

All values are randomly generated rather than taken from real people. Values that resemble PII, such as versions,
dates, order numbers and checksums, serve as hard negatives.
"""

import json
import re
from collections.abc import Callable
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ANNOTATED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Alphabets for template placeholders: <d4> expands to four digits, <w> to a random word, and so on.
_ALPHABETS = {
    "d": digits,
    "n": "23456789",
    "x": digits + "abcdef",
    "U": ascii_uppercase + "234567",
    "a": ascii_letters + digits,
    "p": ascii_letters + digits + "!#$%*",
}

_CARD_CUES = (
    "card ",
    "credit card number: ",
    "my visa is ",
    "debit card no. ",
    "Karte ",
    "tarjeta ",
)
_PHONE_CUES = "call ", "phone: ", "Tel. ", "call me at ", "my mobile number is ", "fax "
_SECRET_CUES = (
    'token = "',
    "password: ",
    "API_KEY=",
    "secret: '",
    "Bearer ",
    'api key = "',
    "pwd=",
)
_NUMBER_CUES = (
    "order ",
    "invoice no. ",
    "serial: ",
    "tracking number ",
    "ISBN ",
    "part ",
    "ref ",
    "total ",
)
_DIGEST_CUES = "commit ", "sha256: ", 'checksum = "', "md5=", "uuid "
_NAME_CUES = "note: ", 'name = "', "path=", "https:/", ""
_NO_CUE = ("",) * 6


def _generate_card(random: Random, body: str = "") -> str:
    body = body or random.choice("3456") + _fill_template("<d14>", random)
    luhn_sum = sum(
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(reversed(body))
    )
    return random.choice(["", "", " ", "-", "."]).join(
        re.findall("....", f"{body}{-luhn_sum % 10}")
    )


def _generate_invalid_card(random: Random) -> str:
    number = _generate_card(random, _fill_template("<d15>", random))
    return number[:-1] + random.choice(digits.replace(number[-1], ""))


def _generate_iban(random: Random) -> str:
    country = random.choice(["DE", "FR", "ES", "AT"])
    account = _fill_template(random.choice(["<d16>", "<d18>"]), random)
    remainder = (
        int(account + "".join(str(int(letter, 36)) for letter in country) + "00") % 97
    )
    return random.choice(["", " "]).join(
        re.findall(".{1,4}", f"{country}{98 - remainder:02}{account}")
    )


_Format = str | Callable[[Random], str]

# Each case is (PII kind or None for a hard negative, value formats, context cues that may precede the value).
_CASES: tuple[tuple[str | None, tuple[_Format, ...], tuple[str, ...]], ...] = (
    (
        "email",
        ("<w> [at] <w> [dot] com", "<w>.<w>(at)<w>.org", "<w>{at}<w> dot net"),
        ("mail ", "write to ", "", ""),
    ),
    ("email", ("<w> @ <w>.com",), ("email: ", "contact ", "reach me at ")),
    (
        "ip",
        ("2001:db8:<x4>::<x3>", "<x4>:<x4>:<x3>:<x4>:<x2>:<x4>:<x4>:<x4>"),
        ("ip ", ""),
    ),
    (
        "ip",
        (
            "1<d2>.<d2>.1<d2>.<d2>",
            "<d2>.1<d2>.<d2>.1<d2>",
            "1<d2>[.]<d2>[.]<d1>[.]<d2>",
        ),
        ("server ", "", ""),
    ),
    ("card", (_generate_card,), _CARD_CUES + _NO_CUE),
    ("card", (_generate_invalid_card,), _CARD_CUES),
    (
        "phone",
        ("(<n3>) 555-<d4>", "<n3>-555-<d4>", "<n3>.555.<d4>", "+1 (<n3>) 555-<d4>"),
        _PHONE_CUES + _NO_CUE,
    ),
    (
        "phone",
        (
            "<n3>555<d4>",
            "0<d2> <d4> <d4>",
            "0<d1> <d2> <d2> <d2> <d2>",
            "0<d3>/<d7>",
            "555-<d4>",
        ),
        _PHONE_CUES,
    ),
    ("national_id", ("<d3>-<d2>-<d4>",), ("SSN ", "", "")),
    (
        "national_id",
        ("<d9>", "<d3> <d2> <d4>"),
        ("SSN: ", "social security number ", "tax id "),
    ),
    ("iban", (_generate_iban,), ("IBAN ", "transfer to ", "", "")),
    (
        "secret",
        ("<x40>", "<x32>", "<x64>", "<a32>", "<a24>", "<p12>", "<p9>"),
        _SECRET_CUES,
    ),
    (
        "secret",
        ("AKIA<U16>", "ghp_<a36>", "sk-<a40>", "xoxb-<d11>-<a24>"),
        _SECRET_CUES + _NO_CUE,
    ),
    (
        None,
        (
            _generate_invalid_card,
            "978<d10>",
            "<d12>",
            "<d9>",
            "<d10>",
            "<d7>",
            "DE<d20>",
        ),
        _NUMBER_CUES + _NO_CUE,
    ),
    (None, (_generate_invalid_card,), _NO_CUE),
    (None, ("<d3>-<d3>-<d4>", "<d3>-<d2>-<d4>", "<d4>-<d4>", "<U20>"), _NUMBER_CUES),
    (
        None,
        (
            "20<d2>-0<d1>-1<d1>",
            "1<d1>.0<d1>.19<d2>",
            "19<d2>-20<d2>",
            "1<d1>:<d2>:<d2>",
        ),
        ("date: ", "on ", ""),
    ),
    (
        None,
        (
            "<d2> <d3> <d3>",
            "<d4>.<d2>",
            "+<d2>.<d2>",
            "<d2>.<d1>.<n4>.<d3>",
            "<d2> <d2> <d2>",
        ),
        ("version ", ""),
    ),
    (
        None,
        ("<x40>", "<x32>", "<x64>", "<x8>-<x4>-<x4>-<x4>-<x12>"),
        _DIGEST_CUES + _NO_CUE[:3],
    ),
    (None, ("<w><w>", "<w>_<w>_<w>_<d2>", "/<w>/<w>/<d4>/<w>", "<w>(<w>)"), _NAME_CUES),
    (None, ("<w> @ <d1>.<d2>", "<w> @ <w>.<w>"), _NO_CUE),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences matching :data:`ANNOTATED_SCHEMA`, each with one PII value or hard negative."""
    random = Random(seed)
    sentences = json.dumps(
        [
            _generate_sentence(random, *_CASES[index % len(_CASES)])
            for index in range(count)
        ]
    )
    parsed = F.from_json(F.lit(sentences), f"array<struct<{ANNOTATED_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _generate_sentence(
    random: Random,
    kind: str | None,
    formats: tuple[_Format, ...],
    cues: tuple[str, ...],
) -> dict:
    value_format = random.choice(formats)
    cue = random.choice(cues)
    value = (
        _fill_template(value_format, random)
        if isinstance(value_format, str)
        else value_format(random)
    )
    prefix = _fill_template("<w> " * random.randint(0, 5), random) + cue
    terminator = (
        cue[-1] if cue.endswith(("'", '"')) else random.choice(["", "", ".", ",", "!"])
    )
    text = (
        prefix
        + value
        + terminator
        + _fill_template(" <w>" * random.randint(0, 4), random)
    )
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return {"text": text.upper() if random.random() < 0.05 else text, "spans": spans}


def _fill_template(template: str, random: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        chars, size = (
            (ascii_lowercase, random.randint(2, 9))
            if match[1] == "w"
            else (_ALPHABETS[match[1]], match[2])
        )
        return "".join(random.choices(chars, k=int(size)))

    return re.sub(r"<([A-Za-z])([0-9]*)>", expand_placeholder, template)
