"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is, then again after normalisation removes any obfuscation. Matches from the
second scan are mapped back to source offsets, so every span refers to the original text.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnwatch.llm.disguises import NormalizedText
from cairnwatch.llm.tasks import sanitized_text, with_fields

RESULT_SCHEMA = (
    "pii_spans array<struct<kind: string, start: int, end: int, disguised: boolean>>, "
    "redacted string"
)
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)
DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A PII match with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


class Detector:
    """Finds the leftmost non-overlapping matches of a pattern and drops the invalid ones.

    ``prefilter`` must occur in every match, so texts without it are skipped. If the pattern is
    prefixed with a ``leading_run`` character class, it is tried only at the start of each run: a
    failure there implies failure throughout the run, and retrying would take quadratic time.
    """

    def __init__(
        self,
        pattern: str,
        is_valid: Callable[[str], bool],
        prefilter: str,
        leading_run: str = "",
    ) -> None:
        full_pattern = f"{leading_run}++{pattern}" if leading_run else pattern
        self._here = re.compile(full_pattern)
        self._later = re.compile(
            f"(?<!{leading_run}){full_pattern}" if leading_run else full_pattern
        )
        self._cue = re.compile(prefilter)
        self._is_valid = is_valid

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each valid match."""
        if not self._cue.search(text):
            return
        position = 0
        while match := self._here.match(text, position) or self._later.search(
            text, position
        ):
            if self._is_valid(match[0]):
                yield match.span()
            position = match.end()


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(DIGIT.findall(match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(DIGIT.findall(match)) <= 15


DETECTORS = {
    "email": Detector(
        r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++", bool, "@", "[A-Za-z0-9._%+-]"
    ),
    "ip": Detector(r"(?:\.[0-9]+){3}", _is_ip_address, r"\.[0-9]", "[0-9]"),
    "card": Detector(r"[0-9](?:[ -]?[0-9])++", _is_card, "[0-9]"),
    "phone": Detector(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, r"\+"),
}
KINDS = tuple(DETECTORS)
# Numbers without a country code are ambiguous, so they count only if some digits are spelled out.
LOCAL_PHONE = Detector(r"[0-9](?:[ ().-]{0,2}[0-9])++", _is_phone, "[0-9]")


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans``, ordered by start, kind and end, and the ``redacted`` text.

    Redaction replaces each match with a tag such as ``[EMAIL]``; overlapping spans are merged
    under the first span's tag. Texts without matches, including null and empty ones, have no spans
    and are unchanged. Each row's text is scanned independently, in full and in linear time.
    """
    annotated = with_fields(docs, _redact_batch, sanitized_text(), RESULT_SCHEMA)
    return annotated.withColumn("redacted", F.coalesce("redacted", "text"))


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in a text. An obfuscated span may overlap or contain a plain one."""
    plain_matches = set(_detect(text))
    normalised = NormalizedText(text)
    normalised_matches = (
        set(_detect_obfuscated(text, normalised)) if normalised.had_disguises else set()
    )
    spans = [
        Span(*match, disguised=match not in plain_matches)
        for match in plain_matches | normalised_matches
    ]
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    return (
        (kind, *span)
        for kind, detector in DETECTORS.items()
        for span in detector.find(text)
    )


def _detect_obfuscated(
    source: str, normalised: NormalizedText
) -> Iterator[tuple[str, int, int]]:
    """Yield the PII matches in the normalised text, with offsets mapped back to the source."""
    match_mask = bytearray(len(normalised.text))
    for kind, start, end in _detect(normalised.text):
        match_mask[start:end] = b"\1" * (end - start)
        yield kind, *normalised.source_span(start, end)
    for span in LOCAL_PHONE.find(normalised.text):
        start, end = normalised.source_span(*span)
        if not any(match_mask[slice(*span)]) and any(
            map(str.isalpha, source[start:end])
        ):
            yield "phone", start, end


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _redact_batch(batch: pa.Array) -> Sequence[pa.Array]:
    """Return spans and redacted texts, using null for unchanged texts to avoid transferring them."""
    texts = batch.to_pylist()
    spans_per_text = [find_pii_spans(text) for text in texts]
    redacted = [
        _redact(text, spans) if spans else None
        for text, spans in zip(texts, spans_per_text)
    ]
    return [
        pa.array(spans_per_text, pa.list_(SPAN_TYPE)),
        pa.array(redacted, pa.string()),
    ]
