"""Passages against the exact similarity of every window of every document."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from cascata.llm import contamination


def shingles(parts):
    width = min(5, len(parts))
    return Counter(tuple(parts[i : i + width]) for i in range(len(parts) - width + 1))


def best(text, item):
    parts, own = re.findall(r"\w+", (text or "").lower()), re.findall(r"\w+", (item or "").lower())
    if len(parts) < 5 or len(own) < 5:
        return 0
    size, target, top = min(len(own), len(parts)), shingles(own), 0
    for start in range(len(parts) - size + 1):
        part = shingles(parts[start : start + size])
        top = max(top, (part & target).total() / (part | target).total())
    return top


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up items and documents with whole, changed and cut passages of them."""
    pick = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "bcdfglm" for b in ("ara", "eno", "idu", "osi", "ute", "an")]
    say = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    items = [say(pick.randrange(12, 70)) for _ in range(15)] + [say(3), say(5)]
    documents = [None, "", "one", "q ".join(say(50_000))]
    for item in items[:15]:
        changed = [*item]
        changed[pick.randrange(len(item))] = "other"
        for part in (item, changed, item[2:], item[: len(item) // 2], item[:-1] + ["x"]):
            documents.append(" ".join(say(pick.randrange(80)) + part + say(pick.randrange(80))).capitalize() + ".")
        documents.append(", ".join(item[: int(len(item) * 0.95)]).upper())
    documents.append(" ".join(say(20) + items[16] + say(20)))
    rows = [(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (None, " ".join(say(30)))]
    return (
        spark.createDataFrame(rows, "item_id long, text string"),
        spark.createDataFrame([(i, t, 1) for i, t in enumerate(documents)], "doc_id long, text string, item_id int"),
    )


def test_all_similar_passages_are_found(tables, monkeypatch):
    items, documents = tables
    long = {r.doc_id for r in documents.collect() if r.text and len(r.text) > 100_000}
    expected = {
        (d.doc_id, i.item_id) for d in documents.collect() if d.doc_id not in long
        for i in items.collect() if best(d.text, i.text) >= 0.8
    }
    assert len(expected) > 30
    got = {(r.doc_id, r.item_id) for r in contamination.find_passages(documents, items).collect()}
    assert got == expected
    monkeypatch.setattr(contamination, "BLOCK_ITEMS", 10)  # several passes give the same
    assert {(r.doc_id, r.item_id) for r in contamination.find_passages(documents, items).collect()} == expected
    kept = contamination.drop_contaminated(documents, items)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in documents.collect()} - {d for d, _ in expected}


def test_cut_passages_in_ordinary_text():
    """Made-up items that lack up to a tenth of their words."""
    pick = random.Random(7)
    say = lambda n: [f"w{pick.randrange(3000)}" for _ in range(n)]
    items = [say(pick.randrange(25, 60)) for _ in range(400)]
    texts = [" ".join(say(30) + item[: len(item) - len(item) // 10] + say(30)) for item in items]
    index = contamination.ItemIndex([*range(400)], [" ".join(item) for item in items])
    found = index.search(pa.array(texts, pa.large_string()))
    expected = [i for i, text in enumerate(texts) if best(text, " ".join(items[i])) >= 0.8]
    assert len(expected) > 300
    assert [i for i, rows in enumerate(found) if i in {row["item_id"] for row in rows}] == expected


def test_empty_tables(tables):
    items, documents = tables
    assert contamination.find_passages(documents, items.limit(0)).count() == 0
    assert contamination.find_passages(documents.limit(0), items).count() == 0
    assert contamination.drop_contaminated(documents, items.limit(0)).count() == documents.count()
