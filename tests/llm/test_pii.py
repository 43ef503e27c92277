"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from rostersync.llm import pii, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    deduplicate_texts_by_id,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, capture_writes

CARD_NUMBER = "4111 1111 1111 1111"


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_seed_spans_match_reference_rules(spark, tmp_path):
    fragments = [
        CARD_NUMBER,
        "4111-1111-1111-1112",
        "a.b@c.example",
        "@",
        "x@y",
        "+1 (555) 010-9999",
        "+12",
        "10.0.0.255",
        "1.2.3.256",
    ]
    fragments += ["000001.2.3.4", "9" * 30, ".", "-", "_", "%", " ", " ", "\n", "𠀋é"]
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
    ]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (8, "zz a@b.example"),
        (None, CARD_NUMBER),
    ]
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with capture_writes() as writes:
        result_df = queries.personal_data(spark, str(tmp_path))

    by_id = {row.doc_id: row for row in result_df.collect()}
    assert result_df.count() == len(texts)
    for doc_id, text in deduplicate_texts_by_id(rows).items():
        spans = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        serialized_spans = ",".join(sum(spans, []))
        assert by_id[doc_id][1:6] == (
            *map(len, spans),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert by_id[doc_id].spans.startswith(serialized_spans)
    plans = get_physical_plan(result_df) + "".join(write.plan for write in writes)
    assert "Python" not in plans and "Arrow" not in plans


def test_bootstrapping_iteratively_discovers_patterns_and_identifiers(spark):
    handles = ["jo_1987", "max.power", "kim_lee7"]
    mentions = [f"please reach user{n}@mail.example" for n in range(6)]
    mentions += [
        f"{prefix} {handle}"
        for handle in handles
        for prefix in ("please reach", "gamer tag:")
    ]
    mentions += ["gamer tag: xx_slayer", "unrelated jo_1987", "please reach nobody"]
    # A common phrase can also precede many seeds, and duplicate mentions must not add to a pattern's support.
    non_pii_mentions = ["of the model_3000", "my key abc_12345", *["of the"] * 60]
    mentions += [
        *(f"of the 10.0.0.{n}" for n in range(9)),
        *["my key k@mail.example"] * 9,
        *non_pii_mentions,
    ]
    texts = [
        f"{generate_random_text(2 * n, 5)} {mention} {generate_random_text(2 * n + 1, 5)}"
        for n, mention in enumerate(mentions)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))

    def detect_identifiers(config):
        rows = pii.detect_pii(docs_df, config).collect()
        return sorted(
            texts[row.doc_id][span.start : span.end]
            for row in rows
            for span in row.spans
            if span.kind == "identifier"
        )

    first_iteration_matches = sorted([*handles, *handles, "jo_1987"])
    assert (
        detect_identifiers(pii.BootstrapConfig(min_confidence=0.3, iterations=1))
        == first_iteration_matches
    )
    assert detect_identifiers(pii.BootstrapConfig(min_confidence=0.3)) == [
        *first_iteration_matches,
        "xx_slayer",
    ]


def test_redacts_held_out_identifiers_sharing_context_with_known_ones(spark):
    patient_ids = [f"KX-{7000 + n}" for n in range(40)]
    model_ids = [f"TV-{5000 + n}" for n in range(40)]
    mentions = [
        *(f"patient number {patient_id}" for patient_id in patient_ids),
        *(f"model {model_id}" for model_id in model_ids),
    ]
    texts = [
        f"{generate_random_text(2 * n, 5)} {mention} {generate_random_text(2 * n + 1, 5)}"
        for n, mention in enumerate(mentions)
    ]
    # The single known model ID is redacted, but gives too little support for its pattern to be learned.
    known_df = create_df(
        spark,
        zip([*patient_ids[:6], patient_ids[0], model_ids[0], "absent_1", None]),
        "value string",
    )
    result_df = pii.redact(
        create_documents_df(spark, enumerate(texts)),
        pii.BootstrapConfig(unknown_weight=0.1),
        known=known_df,
    )
    assert_same_rows(
        result_df.select("text"),
        [(re.sub(r"KX-\d+|TV-5000", "[IDENTIFIER]", text),) for text in texts],
    )


def test_redaction_merges_overlaps_handles_long_texts_and_preserves_non_pii(spark):
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "version 1.2.3.999",
        "a" * 200_000 + " 1",
        "1 " * 100_000,
        "7" * 100_000,
    ]
    redactions = {
        f"𠀋 a@b.example, {CARD_NUMBER}.": "𠀋 [EMAIL], [CARD].",
        "root@10.0.0.1 and +4222222222222": "[EMAIL] and [PHONE]",
        "x@y" + ".z" * 50_000: "[EMAIL]",
        "10.0.0.1;𠀋 " * 30_000: "[IP];𠀋 " * 30_000,
    }
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate([*non_pii_texts, *redactions]))
    )
    expected_df = with_conflicting_columns(
        create_documents_df(spark, enumerate([*non_pii_texts, *redactions.values()]))
    )
    result_df = pii.redact(
        docs_df.union(docs_df.where("doc_id = 3")), length_column="n_chars"
    )
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df, expected_df)


def test_detect_pii_handles_empty_input(spark):
    assert pii.detect_pii(create_documents_df(spark, [])).isEmpty()
