"""Detect and mask personal data (PII) using regexes, checksum validation and context scoring.

The patterns use possessive quantifiers and only start at the beginning of a character run. This
doesn't change the matches, but avoids quadratic time and stack overflows on megabyte-long runs of
digits or letters.
"""

from collections.abc import Callable, Sequence
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    conv,
    forall,
    greatest,
    least,
    lit,
    regexp_replace,
    reverse,
    split,
    substring,
    transform,
    translate,
    when,
)

from tickloom.llm.corpus import or_empty
from tickloom.llm.spans import Detector, find_spans, mask_spans

MIN_SCORE = 0.5
CONTEXT_BOOST = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.25

# Words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = "order|invoice|isbn|sku|serial|version|build|part|tracking|ticket|rechnung|facture|factura"
PHONE_CONTEXT_WORDS = (
    "phone|tel|telephone|call|mobile|cell|fax|telefon|handy|téléphone|teléfono|móvil"
)
BIRTH_CONTEXT_WORDS = (
    "born|birth|birthday|dob|geboren|geburtsdatum|naissance|nacimiento"
)
# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|PK|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|EG|UA",
    31: "MT",
}


def passes_luhn(number: Column) -> Column:
    """Check whether a digit string has a valid Luhn check digit."""

    def get_luhn_value(digit: Column, index_from_right: Column) -> Column:
        doubled = translate(digit, digits, "0246813579")
        return when(index_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(split(reverse(number), ""), get_luhn_value)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def mod_97(code: Column) -> Column:
    """Compute an uppercase alphanumeric string modulo 97, mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(split(code, ""), lit(0), update_remainder)


def make_context_scorer(
    base_score: float,
    context_words: str,
    validator: Callable[[Column], Column] | None = None,
) -> Callable[[Column, Column], Column]:
    """Build a scorer that adjusts `base_score` for positive and negative context words.

    Scores are clamped to [0, 1]. Matches rejected by `validator` get a null score.
    """

    def score(match: Column, context: Column) -> Column:
        def context_contains(words: str) -> Column:
            return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast(
                "int"
            )

        adjusted = F.round(
            base_score
            + CONTEXT_BOOST * context_contains(context_words)
            - NEGATIVE_CONTEXT_PENALTY * context_contains(NEGATIVE_CONTEXT_WORDS),
            2,
        )
        clamped = greatest(lit(0.0), least(lit(1.0), adjusted))
        return when(validator(match), clamped) if validator else clamped

    return score


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    return when(
        F.length(_extract_digits(match)).between(12, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    compact = translate(match, " ", "")
    return mod_97(regexp_replace(compact, "^(.{4})(.*)$", "$2$1")) == 1


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _is_french_insurance_number(match: Column) -> Column:
    number = substring(_extract_digits(match), 1, 13)
    check_digits = substring(_extract_digits(match), 14, 2)
    return 97 - mod_97(number) == check_digits.cast("int")


_IBAN_PATTERN = "|".join(
    rf"(?:{countries})(?:\x20?[A-Z0-9]){{{length - 2}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)
DETECTORS = (
    Detector(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        make_context_scorer(
            0.8, "e-?mail|mailto|contact|write|courriel|correo|kontakt"
        ),
        base=True,
        triggers="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        make_context_scorer(
            0.6, "ip|address|host|server|client|login|adresse|dirección", _is_ip_address
        ),
        base=True,
        triggers=digits,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        make_context_scorer(
            0.7,
            "card|visa|mastercard|amex|credit|debit|cvv|karte|carte|tarjeta",
            _is_card_number,
        ),
        base=True,
        triggers=digits,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        make_context_scorer(0.65, PHONE_CONTEXT_WORDS, _is_phone_number),
        base=True,
        triggers="+",
    ),
    Detector(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{_IBAN_PATTERN})\b",
        make_context_scorer(
            0.8, "iban|account|bank|transfer|konto|compte|cuenta", _is_iban
        ),
        triggers=digits,
    ),
    Detector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        make_context_scorer(
            0.55, "ssn|social security|taxpayer", _is_social_security_number
        ),
        triggers="-",
    ),
    Detector(
        "nir",
        r"[12](?<![0-9]{2})(?:\x20?[0-9]){14}(?![0-9])",
        make_context_scorer(
            0.4, "nir|insee|sécurité sociale|sécu", _is_french_insurance_number
        ),
        triggers="12",
    ),
    Detector(
        "local_number",
        r"[0-9(](?<![0-9+(].)[0-9][\x20()./0-9-]{6,16}[0-9](?![0-9])",
        make_context_scorer(0.3, PHONE_CONTEXT_WORDS, _is_phone_number),
        triggers=digits,
    ),
    Detector(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|(?:[0-3]?[0-9][./]){2}[0-9]{4})(?![0-9])",
        make_context_scorer(0.25, BIRTH_CONTEXT_WORDS),
        triggers=("19", "20"),
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)


def find_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the personal data `spans` in each row's `text` (see `find_spans`).

    Email addresses, IP addresses, card numbers and international phone numbers only need to pass
    validation; other kinds must also reach `min_score`. Substrings of an invalid match are not
    retried. Null and empty texts have no spans. Returns one row per input row, including duplicate
    rows and null ids.
    """
    return docs.select(
        "doc_id", find_spans(or_empty(), detectors, min_score).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each detected span in `text` with a tag, preserving all rows, columns and nulls."""
    spans = find_spans(or_empty(), detectors, min_score)
    return docs.withColumn("text", mask_spans(col("text"), spans))
