"""All addresses, numbers, keys and passwords in this module are synthetic test data."""

import re
from random import Random

from flowtally.llm.personal_data import find_personal_data, mask_personal_data
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, uses_python_udf, with_conflicting_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4111 1111 1111 1111"


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def findings(spark, texts: list[str | None]) -> list[list]:
    findings_df = find_personal_data(
        with_conflicting_columns(documents(spark, texts), "findings")
    )
    assert not uses_python_udf(findings_df)
    return [
        row.findings
        for row in sorted(findings_df.select("doc_id", "findings").collect())
    ]


def test_unambiguous_pii_types_match_reference_patterns(spark):
    rng = Random(1)
    fragments = [
        *"..@@+- \n_😀é1",
        "a",
        "a@b.cd",
        "10.0.255",
        "256",
        "0007",
        CARD,
        "+1 (555) 010-9999",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 30 + "1.2.3.4",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    actual = [
        [s[:3] for s in spans if s.kind in REFERENCE_PATTERNS]
        for spans in findings(spark, texts)
    ]
    assert actual == [reference_pii_spans(text) for text in texts]


def test_ambiguous_pii_types_are_scored_by_checksum_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "pay to GB83 WEST 1234 5698 7654 32 now": [],
        "SSN: 123-45-6789": [("ssn", 0.7)],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "call (555) 010-9999": [("local_phone", 0.7)],
        "call about order 555-010-9999": [],
        'api_token = "0123456789abcdef01"': [("secret", 0.6)],
        "0123456789abcdef01": [],
        "AKIA" + "MADEUP" * 2 + "TEST": [("access_key", 0.85)],
        "server 1.2.3.4": [("ip", 0.95)],
        "version 1.2.3.4": [("ip", 0.3)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in findings(spark, [*cases])
    ]
    assert dict(zip(cases, actual)) == cases


def test_handles_very_long_texts_and_many_findings(spark):
    long_texts = [
        "1" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + " @",
        "x@" + "b." * 200_000 + "c",
    ]
    actual = findings(spark, [*long_texts, "é a@b.cd" * 30_000])
    assert [len(spans) for spans in actual] == [0, 0, 0, 1, 30_000]
    assert actual[-1][-1][:3] == ("email", 239_994, 240_000)


def test_masks_overlapping_findings_and_preserves_other_text(spark):
    cases = {
        None: None,
        "": "",
        "nothing in 2024": "nothing in 2024",
        f"😀 a@b.cd\n{CARD}, 10.0.0.1.": "😀 [EMAIL]\n[CARD], [IP].",
        "root@10.0.0.1.test+49 30 1234567": "[EMAIL][PHONE]",
    }
    docs = with_conflicting_columns(documents(spark, cases), "findings")
    expected = [(i, text, "clash") for i, text in enumerate(cases.values())]
    assert_same_rows(mask_personal_data(docs.union(docs)), expected * 2)
    assert mask_personal_data(docs.limit(0)).isEmpty()
