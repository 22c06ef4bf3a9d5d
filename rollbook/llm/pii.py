"""Finding and masking personal data, in native expressions only.

A pattern proposes spans, a validator confirms them, and the words around them move the score.
The patterns never try a run of characters twice and never recurse, so they take linear time and
constant stack on any text.
"""

import operator
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.expressions import (
    let,
    replace_spans,
    prefix_scan,
    whole_text,
    with_struct_fields,
)

CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2

# ISO 13616 country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


class Recognizer(NamedTuple):
    """One kind of personal data.

    Attributes:
        kind: Its name in the result.
        pattern: A Java pattern whose leftmost, non-overlapping matches are the proposals.
        marker: Text that every match contains. Texts without it are not searched.
        confirm: Whether a proposal is valid. One that is not is dropped whole.
        score: The score of a valid proposal without telling words around it.
        supporting: Words that raise the score, separated by spaces.
        contrary: Words that lower it.
    """

    kind: str
    pattern: str
    marker: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: str = ""
    contrary: str = ""


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_value(char: Column, position: Column) -> Column:
        value = (F.ascii(char) - ord("0")) * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN (uppercase, without spaces) has valid check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda card: F.length(card).between(13, 19) & passes_luhn(card),
    )


def _is_valid_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _iban_pattern() -> str:
    alternatives = "|".join(
        f"(?<={countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    return f"[A-Z][A-Z](?=[0-9])(?<![A-Za-z0-9]..)(?:{alternatives})(?![A-Za-z0-9])"


_PHONE_CONTEXT_WORDS = "phone telephone tel call mobile cell fax"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda match: F.lit(True),
        0.85,
        "email mail contact write",
        "git ssh",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        ".",
        _is_valid_ip,
        0.7,
        "ip address host server client",
        "version release section",
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        "",
        _is_valid_card,
        0.75,
        "card credit debit visa mastercard amex cvv",
        "isbn order tracking serial",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
        "sum total",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        "",
        lambda match: passes_mod97(F.replace(match, F.lit(" "))),
        0.85,
        "iban account bank transfer",
    ),
    Recognizer(
        "ssn",
        "[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        "-",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        0.4,
        "ssn social security taxpayer",
        "order part invoice",
    ),
    Recognizer(
        "local_number",
        r"(?:\([0-9]{3}\) ?|[0-9](?<![0-9-].)[0-9]{2}[ -])[0-9]{3}-[0-9]{4}(?!-?[0-9])",
        "-",
        lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        0.3,
        _PHONE_CONTEXT_WORDS,
        "order part invoice",
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``personal_data``: spans ``(kind, start, end, score)`` scoring at least ``min_score``.

    Offsets are in code points, end exclusive. Spans are ordered by recognizer, then start, and
    different kinds may overlap. The context window extends 40 characters on each side, stopping at
    an adjacent candidate of the same kind. By default, valid emails, IP addresses, card numbers,
    international phone numbers and IBANs are reported regardless of context, while SSNs and local
    phone numbers require a supporting context word. Null or empty text yields no spans. Returns one
    row per input row, including duplicates, and overwrites any existing ``personal_data`` column.
    """

    def detect_spans(text: Column) -> Column:
        candidates = F.concat(
            *(_candidate_spans(text, recognizer) for recognizer in recognizers)
        )
        return F.filter(candidates, lambda span: span.score >= min_score)

    return with_struct_fields(
        docs, F.struct(let(whole_text(text_col), detect_spans)), ["personal_data"]
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Run ``find_pii`` and replace spans with placeholders like ``[EMAIL]``. Preserves nulls."""

    def to_replacement(span: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.struct(
            span.start.alias("start"), span.end.alias("end"), placeholder.alias("mark")
        )

    redacted = replace_spans(
        whole_text(text_col), F.transform("personal_data", to_replacement)
    )
    return find_pii(docs, recognizers, min_score, text_col).withColumn(
        text_col,
        F.when(F.size("personal_data") > 0, redacted).otherwise(F.col(text_col)),
    )


def _candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return an array with a span for each valid match and a null for each invalid one.

    Spark does not expose match offsets, so they are computed as a running sum of the lengths of
    the matches and the gaps between them.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            fields = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score_context(gaps[i], gaps[i + 1], recognizer).alias("score"),
            )
            return F.when(recognizer.confirm(matches[i]), fields)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_span)

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    all_matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return let(F.when(text.contains(recognizer.marker), all_matches), matches_to_spans)


def _score_context(before: Column, after: Column, recognizer: Recognizer) -> Column:
    window_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))
    score = F.lit(recognizer.score)
    for words, adjustment in (
        (recognizer.supporting, SUPPORT),
        (recognizer.contrary, -DOUBT),
    ):
        if words:
            pattern = rf"(?iu)\b(?:{'|'.join(map(re.escape, words.split()))})\b"
            score += F.when(context.rlike(pattern), adjustment).otherwise(0.0)
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)), 2)
