"""Spelling variants against all pairs in plain Python, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from tickframe.llm.spelling import LONGEST_IN_TRIE, letter_runs, spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _expected(uses: list[str]) -> set[tuple]:
    n = {w: k for w, k in Counter(uses).items() if len(w) >= 5 and k >= 3}
    near = {w: sorted((u for u in n if _one_edit(w, u)), key=lambda u: (-n[u], u)) for w in n}
    form = {w: us[0] if us and n[us[0]] >= 2 * n[w] else None for w, us in near.items()}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def test_variants_match_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(250)]
    # Words around and beyond the trie's longest, and chains of ever rarer forms.
    for size in (LONGEST_IN_TRIE - 1, LONGEST_IN_TRIE, 3 * LONGEST_IN_TRIE):
        long = "".join(rng.choices("abc", k=size))
        words += [long, long[1:], long[:-1] + "x", long + "y", long[:9] + "z" + long[9:]]
    uses = [w for w in words for _ in range(rng.choice([1, 2, 3, 6, 12, 24, 50]))]
    rows = [(w, "x") for w in uses] + [(None, "x"), ("", "x")]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, _expected(uses)))


def test_runs_of_odd_texts(spark):
    rows = [(1, "Étude of ÉTUDE, x2y"), (2, None), (3, ""), (4, "12 _"), (5, "A" * 200_000)]
    found = letter_runs(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()
    assert [(r.doc_id, r.word) for r in found if r.doc_id < 5] == [(1, "Étude"), (1, "of"), (1, "Étude"), (1, "x"), (1, "y")]
    assert [len(r.word) for r in found if r.doc_id == 5] == [200_000]
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_no_table_is_collected_for_a_join(spark):
    limit = "spark.sql.maxBroadcastTableSize"
    # Made up for this test: every tenth word is frequent, and its neighbours are not.
    words = [f"wörd{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    uses = [w for i, w in enumerate(words) for _ in range(3 if i % 10 else 9)]
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "1b")
    try:
        got = spelling_variants(spark.createDataFrame([(w,) for w in uses], "word string")).collect()
    finally:
        spark.conf.set(limit, usual)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _expected(uses)))
