import hashlib
import re
from collections import defaultdict

import pytest

from tidemark.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, row int, name string, blocks int"


def _expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append(r)
    out = []
    for bare, group in groups.items():
        best = min(group, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        for r in group:
            out.append((r[0], best[0], len(group), hashlib.sha256(bare.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes", [3, 8192])
def test_groups_equal_texts_without_spaces(spark, block_bytes):
    long = "añ😀b" * 5000
    rows = [
        (5, "a b c"), (3, "abc"), (4, "a\tb\x0bc"), (1, None), (2, ""), (9, " \n\r\f"), (6, "abcabc"),
        (7, "abcabcabc"), (8, "a bc"), (10, long), (11, long + " "), (12, long[:-1]), (None, "only"), (13, "abc"),
    ]
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(3)
    got = exact_duplicates(docs, block_bytes=block_bytes).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == _expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "same")] * 3, "doc_id long, text string")
    assert sorted(r.kept for r in exact_duplicates(docs).collect()) == [False, False, True]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
