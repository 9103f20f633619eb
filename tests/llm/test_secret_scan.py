"""Test secret scanning against a regex reference and on held-out tokens. All credentials here are fake."""

import hashlib
import random
import re
import string

import pytest

from postpulse.llm import queries
from postpulse.llm.secret_scan import (
    RANDOM,
    TokenModel,
    find_secrets,
    redact_secrets,
    generate_seed_samples,
)
from postpulse.llm.tables import load
from tests.llm.corpus import (
    make_documents,
    make_text,
    read,
    table,
    with_clashing_columns,
)
from tests.support import rows

SAMPLES_SCHEMA = "token string, is_random boolean"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2


def known_spans(text):
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(docs, model):
    return [
        list(map(tuple, row.spans))
        for row in find_secrets(docs, model).orderBy("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def model(spark, sample):
    return TokenModel.fit(generate_seed_samples(load(spark, sample, "documents")))


def test_query_reports_known_patterns_and_ignores_prose(spark, sample):
    expected = []
    for doc in read(sample, "documents"):
        expected_spans = known_spans(doc["text"])
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        counts = (
            sum(span[0] == kind for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert rows(queries.document_secrets(spark, sample)) == sorted(expected)


def test_pattern_edge_cases_match_reference(spark, model):
    texts = [
        f"😀 API_KEY\" : '{HEX}' é Secret={ACCESS}",
        "token=token=abcdef passwd=short password:\tabcdefgh apikey=sixsix",
        f"ſecret=abcdefgh to\N{KELVIN SIGN}en=abcdefgh {HEX[:23]} {HEX.upper()} {ACCESS[:19]} x{HEX}g",
        "token: token = abcdefgh",
    ]
    detected = spans(make_documents(spark, texts), model)
    assert [[span for span in row if span[0] != RANDOM] for row in detected] == list(
        map(known_spans, texts)
    )
    assert [kind for kind, _, _ in detected[0]] == ["assign", "hex", "assign", "access"]


def test_assignment_span_includes_name_but_only_value_is_redacted(
    spark, model, tmp_path
):
    docs = make_documents(spark, [f'😀 Token = "{HEX}" passwd=short api_key:sixsix'])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    serialized = "assign:2:43,hex:11:43,assign:58:72"
    report = queries.document_secrets(spark, str(tmp_path)).drop("doc_id")
    assert rows(report) == [
        (2, 0, 1, hashlib.sha256(serialized.encode()).hexdigest(), serialized)
    ]
    assert rows(redact_secrets(docs, model), "text") == [
        ('😀 Token = "[SECRET]" passwd=short api_key:[SECRET]',)
    ]


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = (
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    )
    keys = [
        "".join(rng.choices(alphabets[n % 3], k=rng.randint(20, 44)))
        for n in range(300)
    ]
    names = sorted(
        {
            name
            for module in (re, random, string, pytest, spark, spark.range(1))
            for name in dir(module)
        }
    )
    non_secrets = [name for name in names if len(name) >= 16] + [
        make_text(n, 6).replace(" ", "_") for n in range(100)
    ]
    non_secrets += [
        "internationalization",
        "docs/getting-started/installation",
        "MAX_CONNECTION_POOL_SIZE",
        "-" * 40,
    ]
    detected = spans(
        make_documents(spark, [f"see {token} here" for token in keys + non_secrets]),
        model,
    )
    assert sum(
        row == [(RANDOM, 4, 4 + len(key))] for row, key in zip(detected, keys)
    ) >= 0.97 * len(keys)
    assert sum(map(bool, detected[len(keys) :])) <= 0.01 * len(non_secrets)


def test_training_labels_determine_which_tokens_are_random(spark):
    docs = make_documents(spark, ["ab" * 10, "cd" * 10])
    samples = [
        ("ab" * 200, True),
        ("cd" * 200 + " é", False),
        (None, True),
        ("", False),
        ("ab" * 900, None),
    ]
    assert spans(docs, TokenModel.fit(table(spark, SAMPLES_SCHEMA, samples))) == [
        [(RANDOM, 0, 20)],
        [],
    ]
    assert spans(docs, TokenModel.fit(table(spark, SAMPLES_SCHEMA, samples[:1]))) == [
        [],
        [],
    ]
    assert spans(docs, TokenModel.fit(table(spark, SAMPLES_SCHEMA, []))) == [[], []]


def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark):
    long_text = make_text(1, 200_000) + " " + "x" * 1_000_000
    input_rows = [(None, None), (1, ""), (1, ""), (2, f"{long_text} token={HEX}!")]
    docs = with_clashing_columns(table(spark, "documents", input_rows))
    model = TokenModel.fit(generate_seed_samples(docs, generated=500))
    hex_span = (len(long_text) + 7, len(long_text) + 39)
    assert spans(docs, model) == [
        [],
        [],
        [],
        [("assign", len(long_text) + 1, hex_span[1]), ("hex", *hex_span)],
    ]
    redacted = redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    assert rows(redacted, "text") == [
        (None,),
        ("",),
        ("",),
        (f"{long_text} token=[SECRET]!",),
    ]
    assert (
        spans(
            docs.limit(0),
            TokenModel.fit(generate_seed_samples(docs.limit(0), generated=500)),
        )
        == []
    )
