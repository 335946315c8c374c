"""Tests for PII and secret detection. All addresses, account numbers and keys are synthetic."""

import hashlib
import re
from random import Random
from string import ascii_letters, digits

import pytest

from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.llm.documents import create_documents_df, generate_text, with_edge_case_rows
from tickloom.llm.personal_data import find_personal_data, mask_personal_data
from tickloom.llm.secret_samples import generate_labelled_samples
from tickloom.llm.secret_scan import find_secrets, train_randomness_model
from tickloom.llm.spans import span_report


def extract_digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def is_card(match):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(extract_digits(m)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def build_expected_report(doc_id, text, patterns):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(patterns.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = {f"n_{kind}": sum(span[2] == kind for span in spans) for kind in patterns}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
    }


def assert_base_spans_match(spark, scanner, patterns, fragments):
    rng = Random(0)
    texts, ids = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    )
    expected = [build_expected_report(*row, patterns) for row in zip(ids, texts)]
    assert all(sum(row[f"n_{kind}"] for row in expected) > 30 for kind in patterns)
    report = span_report(
        scanner(create_documents_df(spark, texts, ids)), list(patterns)
    )
    assert_same_rows(report.select(*expected[0]), expected)


def extract_span_texts(texts, spans_df):
    spans = {row["doc_id"]: row["spans"] for row in collect_rows(spans_df)}
    return [
        [(s["kind"], text[s["start"] : s["end"]]) for s in spans[n]]
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_labelled_samples(
            create_documents_df(spark, [None, generate_text(0, 200)])
        )
    )


def test_pii_spans_match_reference_regexes(spark):
    fragments = "a@b.cc|@|.|..|1|25|256|007|1.2.3|+1|+|-| | |(|)|"
    fragments += "555 0100|4111 1111 1111 1111|x|_|😀|é|\n"
    assert_base_spans_match(
        spark, find_personal_data, PII_PATTERNS, fragments.split("|")
    )


def test_secret_spans_match_reference_regexes(spark, model):
    fragments = "token|PassWd|API_KEY|apikey|toKen|ſecret|=|:| |\"|'|"
    fragments += "AKIA|ABCDEF|0123456789abcdef|00000000|g|😀|\n"
    assert_base_spans_match(
        spark,
        lambda docs: find_secrets(docs, model),
        SECRET_PATTERNS,
        fragments.split("|"),
    )


def test_detects_additional_pii_types_by_checksum_and_context(spark):
    cases = {
        "pay ES91 2100 0418 4502 0005 1332 NOW": [
            ("iban", "ES91 2100 0418 4502 0005 1332")
        ],
        "GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432")],
        "GB82WEST12345698765433.": [],
        "hers is 123-45-6789": [("ssn", "123-45-6789")],
        "Order 123-45-6789, or 666-45-6789": [],
        "Téléphone: (202) 555-0143": [("local_number", "(202) 555-0143")],
        "the hotel had 202 555 0143 guests": [],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143")],
        "born on 03/04/1975": [("birth_date", "03/04/1975")],
        "opened on 03/04/1975": [],
        "NIR 1 85 05 78 006 084 91": [("nir", "1 85 05 78 006 084 91")],
    }
    assert extract_span_texts(
        cases, find_personal_data(create_documents_df(spark, list(cases)))
    ) == list(cases.values())


def test_context_adjusts_score_without_dropping_span(spark):
    docs = create_documents_df(
        spark, ["version 10.2.0.1", "see 10.2.0.1", "10.2.0.1 is the server"]
    )
    assert collect_sorted_tuples(find_personal_data(docs), "doc_id", "spans.score") == [
        (0, [0.35]),
        (1, [0.6]),
        (2, [0.9]),
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        "😀 a@b.cc\ufeff é 192.0.2.1": "😀 [EMAIL]\ufeff é [IP]",
        "x@192.0.2.1 +1 202 555 0143@b.cc!": "[EMAIL] [PHONE]!",
        "\ufeffnothing 12": "\ufeffnothing 12",
        "": "",
        None: None,
    }
    docs = create_documents_df(spark, list(cases))
    masked = mask_personal_data(docs)
    assert collect_sorted_tuples(masked, "doc_id", "text") == list(
        enumerate(cases.values())
    )
    assert_same_rows(masked.drop("text"), docs.drop("text"))


def test_long_runs_and_many_spans_avoid_quadratic_time(spark, model):
    texts = [
        "1" * 10**6,
        "1 " * 10**5,
        "a" * 10**6 + "@",
        "a@b" + ".c" * 10**5,
        "é a@b.cc" * 20_000,
    ]
    docs = create_documents_df(spark, texts)
    masked = [
        text
        for _, text in collect_sorted_tuples(mask_personal_data(docs), "doc_id", "text")
    ]
    assert masked == [*texts[:3], "[EMAIL]", "é [EMAIL]" * 20_000]
    assert [
        len(spans) for spans in extract_span_texts(texts, find_secrets(docs, model))
    ] == [1, 0, 1, 0, 0]


def test_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = Random(1)
    keys = [
        "".join(rng.choices(ascii_letters + digits, k=rng.randint(24, 48)))
        for _ in range(300)
    ]
    identifiers = [
        "getElementsByTagName",
        "AbstractSingletonProxyFactoryBean",
        "MAXIMUM_ALLOWED_PAYLOAD_BYTES",
        "Donaudampfschifffahrtsgesellschaft",
        "internationalization",
        "usr/share/doc/python3/examples",
        "quarterly-earnings-2024-03-31",
        "XMLHttpRequestUpload",
        "test_parse_utf8_with_bom",
        "123e4567-e89b-12d3-a456-426614174000",
        "31415926535897932384626433",
    ]
    actual = extract_span_texts(
        identifiers + keys,
        find_secrets(create_documents_df(spark, identifiers + keys), model),
    )
    assert actual[: len(identifiers)] == [[]] * len(identifiers)
    assert (
        sum(
            spans == [("random", key)]
            for spans, key in zip(actual[len(identifiers) :], keys)
        )
        >= 294
    )


def test_randomness_model_learns_from_custom_labels(spark):
    samples = [
        ("abab" * 9, True),
        ("aabb" * 9, False),
        ("aaaa" * 9, False),
        (None, True),
        ("ab", None),
    ]
    custom_model = train_randomness_model(
        spark.createDataFrame(samples, "text string, is_secret boolean")
    )
    texts = ["ab" * 15, "aabb" * 7]
    assert extract_span_texts(
        texts, find_secrets(create_documents_df(spark, texts), custom_model)
    ) == [[("random", texts[0])], []]


def test_scans_avoid_python_udfs_and_shuffles_and_handle_empty_input(
    spark, model, capsys
):
    docs = create_documents_df(spark, ["x"]).repartition(1)
    empty_docs = create_documents_df(spark, [])
    for scanned in (
        find_personal_data(docs),
        mask_personal_data(docs),
        find_secrets(docs, model),
    ):
        scanned.explain()
        assert not re.search("Python|Arrow|hashpartitioning", capsys.readouterr().out)
    assert find_personal_data(empty_docs).isEmpty()
    assert find_secrets(
        empty_docs, train_randomness_model(generate_labelled_samples(empty_docs))
    ).isEmpty()
