"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from cascata.llm import spellings

LETTERS = "abcdeé×ß"


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in counts if one_apart(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    result = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        result.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return result


def varied(pick, word):
    at = pick.randrange(len(word) + 1)
    return pick.choice([word[:at] + word[at + 1 :], word[:at] + pick.choice(LETTERS) + word[at + pick.randint(0, 1) :]])


@pytest.mark.parametrize("cell_words", [4096, 7])
def test_all_near_words_are_found(spark, monkeypatch, cell_words):
    """Also when common halves are cut into many cells."""
    monkeypatch.setattr(spellings, "CELL_WORDS", cell_words)
    pick = random.Random(3)
    words = ["aaaaaa", "aaaaaaa", "abcabc" * 30] + ["".join(pick.choices(LETTERS, k=pick.randint(5, 9))) for _ in range(60)]
    for _ in range(700):
        words.append(varied(pick, pick.choice(words)))
    # Frequencies from 3 up to thousands give chains of several forms.
    rows = [(w,) for w in dict.fromkeys(words) for _ in range(int(3 * 5 ** (pick.random() * pick.random() * 5)))]
    got = spellings.group_spellings(spark.createDataFrame(rows, "word string")).collect()
    wanted = plain([w for (w,) in rows])
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted
    assert any(root not in (form, word) for word, form, root, *_ in wanted)


def test_words_of_texts(spark):
    texts = ["Straße, STRASSEN; l'Évolution×2 abcdef", None, "", "short " * 5, "x" * 200_000 + " Ünlütü_ışıklar"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    wanted = [
        (i, run.translate(lower)) for i, t in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(run) > 5
    ]
    assert [tuple(r) for r in spellings.words_of(df).collect()] == wanted
    assert spellings.group_spellings(spellings.words_of(df.filter("false"))).count() == 0
