"""Ranked search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from salesvec.llm import ranked_search
from salesvec.llm.ranked_search import Requests, search, signatures

RNG = random.Random(2)
WORDS = [RNG.choice(["al", "Ber", "çe", "do1"]) + str(RNG.randrange(10**d)) for d in (1, 2, 3) for _ in range(60)]
DOCS = [
    *[(i, " ".join(RNG.choices(WORDS, k=RNG.choice([1, 5, 40, 300])))) for i in range(300)],
    (300, " ".join(WORDS * 40)),
    (301, " ".join(WORDS[:20]) * 30),
    (302, None),
    (303, ""),
    (304, "_ . !"),
    (305, "same words here"),
    (306, "same words here"),
    (306, "same words here"),
    (None, "same words"),
]
ITEMS = [(i, " ".join(RNG.choices(WORDS, k=12))) for i in range(25)] + [(90, "Words same, same"), (91, None), (92, "unheard"), (93, ""), (None, "al1 here")]


def terms(text: str | None) -> Counter:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def plain_search(docs, items, k):
    counted = [(i, c, sum(c.values())) for i, c in ((i, terms(t)) for i, t in docs) if c]
    held, words = Counter(t for _, c, _ in counted for t in c), sum(n for *_, n in counted)
    found = []
    for item, text in items:
        scores = []
        for doc, counts, n in counted:
            m = 100 - 75 + (75 * n * len(counted)) // words
            score = sum(
                times * math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t, times in terms(text).items()
                if t in counts
            )
            scores += [(-score, doc is None, doc)] if score else []
        found += [(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k])]
    return found


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((v is None, v or 0) for v in r))


@pytest.mark.parametrize(("per_pass", "to_send"), [(500_000, 2_000_000), (40, 0)])
def test_search_equals_plain_scores(spark, monkeypatch, per_pass, to_send):
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", per_pass)
    monkeypatch.setattr(ranked_search, "PAIRS_TO_SEND", to_send)
    docs = spark.createDataFrame([(*d, 1) for d in DOCS], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame([(*i, 1) for i in ITEMS], "item_id long, text string, request int")
    assert in_order(search(docs, items, 7).collect()) == in_order(plain_search(DOCS, ITEMS, 7))


def test_bounds_are_never_too_low(spark):
    signed = signatures(spark.createDataFrame(DOCS, "doc_id long, text string").where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    rows = [{"request": i, "term": t, "weight": 1 + n} for i, text in ITEMS if i is not None for n, t in enumerate(terms(text))]
    size = sum(len(r["doc_ids"]) for r in signed), sum(sum(r["sizes"]) for r in signed)
    requests, texts = Requests(rows, *size), dict(DOCS)
    above = total = 0
    for row in signed:
        bounds = requests.bounds(np.array(row["sizes"]), row["bitmaps"])
        for column, doc in enumerate(row["doc_ids"]):
            scores = np.array(requests.scores(texts[doc].encode(), requests.numbers.tolist()))
            assert (bounds[:, column] >= scores).all()
            above, total = above + bounds[:, column].sum(), total + scores.sum()
    assert above < 1.2 * total


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS[:3], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS[:3], "item_id long, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
