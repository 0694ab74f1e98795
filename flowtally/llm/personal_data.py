"""Detecting and masking personal data (PII), in plain Spark SQL and without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context
words raise or lower each span's score. Kinds that are unambiguous once validated are always
reported; the others only if they reach the minimum score.

The patterns use possessive quantifiers and match only at the start of a run of their characters, so
that a very long run of letters or digits neither overflows the stack nor takes quadratic time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    exists,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from flowtally.llm.expressions import let, coalesce_empty, prefix_sums

MIN_SCORE = 0.5

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.3
# Context words that suggest a nearby number is a false positive.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "checksum",
    "commit",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SECRET_CONTEXT_WORDS = (
    "password",
    "passwd",
    "token",
    "secret",
    "key",
    "apikey",
    "bearer",
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


def passes_luhn(digits: Column) -> Column:
    def digit_value(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(split(reverse(digits), ""), digit_value)
    return aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 7064 mod-97 checksum.

    With the first four characters moved to the end and letters read as 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(13, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_iban(match: Column) -> Column:
    account = replace(match, lit(" "))
    return length(account).between(15, 34) & passes_mod_97(account)


@dataclass(frozen=True)
class Detector:
    """Detector for one kind of personal data. Texts that don't match the ``cue`` regex are skipped."""

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    always: bool = False
    cue: str = "[0-9]"


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        context=("email", "mail", "mailto", "contact", "courriel", "correo"),
        always=True,
        cue="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        context=("ip", "address", "host", "server", "client"),
        confirm=_is_ipv4_address,
        always=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.65,
        context=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "karte",
            "carte",
            "tarjeta",
        ),
        confirm=_is_card_number,
        always=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
        confirm=lambda match: length(_extract_digits(match)).between(9, 15),
        always=True,
    ),
    Detector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        score=0.85,
        context=("iban", "account", "bank", "konto", "compte", "cuenta"),
        confirm=_is_iban,
    ),
    Detector(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.35,
        context=("ssn", "social security", "taxpayer"),
        confirm=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Detector(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
        score=0.35,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Detector(
        "access_key",
        r"AKIA(?<!\w....)[A-Z0-9]{16}(?!\w)",
        score=0.85,
        context=_SECRET_CONTEXT_WORDS,
        cue="AKIA",
    ),
    Detector(
        "secret",
        r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,}+",
        score=0.25,
        context=_SECRET_CONTEXT_WORDS,
        confirm=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``findings``: the kind, start, exclusive end and score of each span in ``text``.

    Offsets are zero-based and count code points. Findings are ordered by detector, then by start.
    Each detector reports its leftmost non-overlapping matches; a match that fails validation is
    dropped and not retried. Findings of different kinds may overlap. A null text has no findings. All
    rows are preserved, including duplicates, and an existing ``findings`` column is overwritten.
    """
    return docs.withColumn(
        "findings", _run_detectors(coalesce_empty("text"), detectors, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each finding in ``text`` with its kind, e.g. ``[EMAIL]``, leaving the rest unchanged.

    Overlapping findings merge into one mask, named after the one that starts first. Nulls are preserved.
    """
    text = col("text")

    def apply_masks(findings: Column) -> Column:
        return when(size(findings) > 0, _mask_spans(text, findings)).otherwise(text)

    return docs.withColumn(
        "text",
        let(_run_detectors(coalesce_empty("text"), detectors, min_score), apply_masks),
    )


def _run_detectors(
    text: Column, detectors: Sequence[Detector], min_score: float
) -> Column:
    cues = list(dict.fromkeys(detector.cue for detector in detectors))

    def detect(has_cue: Column) -> Column:
        span_arrays = [
            when(has_cue[cues.index(d.cue)], _find_spans(text, d, min_score))
            for d in detectors
        ]
        return concat(
            *[coalesce(spans, array().cast(_SPANS_SCHEMA)) for spans in span_arrays]
        )

    return let(array(*[text.rlike(cue) for cue in cues]), detect)


def _find_spans(text: Column, detector: Detector, min_score: float) -> Column:
    """Find one detector's spans. Offsets are prefix sums of the lengths of the matches and the gaps."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - length(matches[i])
            score = _score_match(detector, gaps[i], gaps[i + 1])
            fields = {
                "kind": lit(detector.kind),
                "start": start,
                "end": end,
                "score": score,
            }
            span = struct(*[value.alias(name) for name, value in fields.items()])
            return when(detector.confirm(matches[i]), span)

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        threshold = 0.0 if detector.always else min_score
        return F.filter(
            transform(prefix_sums(segment_lengths), build_span),
            lambda s: s["score"] >= threshold,
        )

    def build_spans_if_any_valid(matches: Column) -> Column:
        spans = let(
            split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(exists(matches, detector.confirm), spans)

    return let(
        regexp_extract_all(text, lit(detector.pattern), 0), build_spans_if_any_valid
    )


def _score_match(detector: Detector, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(_CONTEXT_BEFORE)), left(after, lit(_CONTEXT_AFTER))
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        ).cast("int")

    score = detector.score + _SUPPORT * contains_any(detector.context)
    score -= _DOUBT * contains_any(_NEGATIVE_CONTEXT_WORDS)
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 2)


def _mask_spans(text: Column, findings: Column) -> Column:
    """Replace spans with masks, merging those that overlap.

    Starts and ends are sorted independently, so any unmasked text lies between an end and the next start.
    """

    def build_masked_text(
        characters: Column, span_starts: Column, span_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(span_ends, i - 1), lit(0))
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), mask),
            )

        masked_prefix = array_join(transform(span_starts, build_segment), "")
        return concat(masked_prefix, substr(text, element_at(span_ends, -1) + 1))

    inputs = struct(
        split(text, "").alias("characters"),
        sort_array(
            transform(
                findings,
                lambda f: struct(f["start"].alias("start"), f["kind"].alias("kind")),
            )
        ).alias("openings"),
        sort_array(findings["end"]).alias("ends"),
    )
    return let(
        inputs,
        lambda args: build_masked_text(
            args["characters"], args["openings"], args["ends"]
        ),
    )
