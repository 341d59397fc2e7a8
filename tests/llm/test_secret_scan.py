import hashlib
import random
import re

from tidemark.llm.secret_scan import mask_secrets, scan_secrets

# All secrets below are made up for these tests.
ASSIGN = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _base(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def _text(rng):
    parts = [
        "password", "PassWd", "secret", "token", "api_key", "ApiKey", '"', "'", " ", " ", ":", "=", "= ", "abc", "hunter22", "é😀",
        "AKIA", "AKIA" * 3, "0123456789ABCDEF", "deadbeef" * 3, "f" * 30, "0a1b2c3d", "\n", "word",
    ]
    return "".join(rng.choice(parts) for _ in range(rng.randrange(60)))


def test_named_patterns(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng)) for i in range(400)] + [(None, None), (500, ""), (501, "token=token:abcdefgh")] + [(502, "token=abcdef")] * 2
    docs = spark.createDataFrame([(*r, f"s{i % 3}", 1) for i, r in enumerate(rows)], "doc_id long, text string, source string, kind int")
    got = sorted(scan_secrets(docs).collect(), key=lambda r: str(r.doc_id))
    for (i, text), r in zip(sorted(rows, key=lambda r: str(r[0])), got, strict=True):
        spans = _base(text or "")
        names = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)
        assert r.doc_id == i and r.base_sha256 == hashlib.sha256(names.encode()).hexdigest(), text
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert {*filter(None, names.split(","))} <= {*r.spans.split(",")}


def test_opaque_strings_count_only_with_one_owner(spark):
    copied, own = "Zx9" * 9, "Qy7" * 9
    rows = [(1, f"a {copied} b {own}", "x"), (2, copied, "y"), (3, f"{own}é", "x"), (4, copied, None)]
    docs = spark.createDataFrame([(*r, 1, None) for r in rows], "doc_id long, text string, source string, row int, matches int")
    got = {r.doc_id: r for r in scan_secrets(docs).collect()}
    assert [got[i].spans for i in (1, 2, 3, 4)] == ["opaque:32:59", "", "opaque:0:27", ""]
    assert got[1].n_live == 1
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert sorted(masked.select("doc_id", "text").collect()) == [(1, f"a {copied} b [secret]"), (2, copied), (3, "[secret]é"), (4, copied)]


def test_overlapping_secrets_share_a_mask(spark):
    rows = [(1, f"x token={'0a' * 20}; y AKIA{'7' * 16}é", "s"), (2, None, "s"), (3, "plain", None)]
    masked = mask_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "x [secret]; y [secret]é", 2: None, 3: "plain"}


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
