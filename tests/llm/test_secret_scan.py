"""Tests for secret scanning against reference regular expressions. All credentials are fake."""

import hashlib
import random
import re

from kerbline.llm import jobs
from kerbline.llm.secret_scan import redact, scan_secrets
from tests.llm.support import documents
from tests.support import plan_of, collect_rows, table_rows, collect_sorted_values

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "Q7" * 8
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
FRAGMENTS = [
    *(
        "token",
        "API_key",
        "Passwd",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "😀",
        "é",
        "abcde",
        "ſecret",
        "x",
    ),
    *(HEX, HEX[:12], ACCESS, ACCESS[:-1]),
]


def base_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_base_spans_match_reference_for_recorded_and_edge_case_texts(
    spark, medium_dir, tmp_path
):
    rng = random.Random(0)
    texts = [None, "", "token=token = abcdefgh", f"😀 {HEX} " * 20_000]
    texts += ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(500)]
    texts += [row["text"] for row in table_rows(medium_dir, "documents")]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.secret_spans(spark, tmp_path)
    assert not re.search("Python|Arrow|Pandas", plan_of(result))
    rows = collect_rows(result)
    assert len(rows) == len(texts)
    for row in rows:
        spans = base_spans(texts[row["doc_id"]])
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"]) == spans
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_classifies_value_as_example_only_when_shared_by_many_owners(huge_spark):
    single_owner = [(f"key {HEX}", f"ann/repo{n}") for n in range(60)]
    widely_copied = [
        (ACCESS, source) for source in ("ann/a", "ann/b", "bo/a", "bo/b", None)
    ]
    few_copies = [
        ("secret: s3cr3t-value", source) for source in ("ann/a", "bo/a", "cy/a", "cy/a")
    ]
    other_cases = [
        ("password=changeme", "ann/a"),
        ("ghp_" + "z1" * 18, "bo/a"),
        ("aB3" * 11, "bo/a"),
    ]
    texts, sources = zip(*single_owner, *widely_copied, *few_copies, *other_cases)
    findings = scan_secrets(documents(huge_spark, texts, sources=sources))
    assert set(
        collect_sorted_values(findings, "kind", "owners", "repositories", "verdict")
    ) == {
        ("hex", 1, 60, "live"),
        ("access", 3, 5, "example"),
        ("assign", 3, 3, "live"),
        ("assign", 1, 1, "placeholder"),
        ("vendor", 1, 1, "live"),
        ("random", 1, 1, "live"),
    }


def test_redact_masks_live_secrets_once_and_preserves_other_text(spark):
    pem_template = "-----BEGIN RSA PRIVATE KEY-----{}-----END RSA PRIVATE KEY-----"
    cases = [
        (None, f'😀 token = "{HEX}" é {ACCESS}', '😀 token = "#" é #'),
        (1, f"{HEX} twice", "# twice"),
        (1, f"{HEX} twice", "# twice"),
        (1, "the same id", "the same id"),
        (
            2,
            f"secret=x{HEX}-{ACCESS}.x password: changeme",
            "secret=# password: changeme",
        ),
        (3, pem_template.format("\nTWFkZSB1cA==" * 4), pem_template.format("#")),
        (4, f"é {HEX}" * 20_000, "é #" * 20_000),
        (5, None, None),
    ]
    ids, texts, expected_texts = zip(*cases)
    docs = documents(spark, texts, ids)
    redacted_df = redact(docs, scan_secrets(docs), "#")
    assert redacted_df.columns == docs.columns
    assert collect_sorted_values(redacted_df, "doc_id", "text") == list(
        zip(ids, expected_texts)
    )


def test_scan_and_redact_handle_empty_input(spark):
    docs = documents(spark, [])
    assert redact(docs, scan_secrets(docs)).collect() == []
