"""Recurring lines go, one-off lines and copied documents stay."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from cascata.llm import templates

# All lines here are made up for the test.
NOTICE = "Subscribe to our newsletter today"


def clean(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, key string, row int").repartition(3)
    result = templates.drop_recurring_lines(df)
    assert result.columns == df.columns and "Python" not in result._jdf.queryExecution().toString()
    return {r.doc_id: r.text for r in result.collect()}


def plain(texts):
    """The same rules with plain loops over all texts."""
    distinct = list(dict.fromkeys(texts))
    mask = lambda line: re.sub(r"(?<!\S)[^\s0-9]*[0-9]\S*", "<*>", line.strip(" "))
    words = lambda line: [w for w in re.split(r"\s+", re.sub(r"[.,;:!?\"'()]", "", line.lower())) if w]
    lines = {t: [mask(line) for line in t.split("\n") if line.strip(" ")] for t in distinct}
    every = [line for t in texts for line in lines[t]]
    short = Counter(line for line in every if len(line.split(" ")) <= 8)
    seen = Counter()
    for line, count in short.items():
        for w in words(line):
            seen[w] += count
    leaf = lambda tokens: (len(tokens), *tokens[:3])
    crowded = Counter(leaf(line.split(" ")) for line in every)

    def patterns(line):
        tokens = line.split(" ")
        below, found = len(tokens) - 3, {line}
        if below > 0 and crowded[leaf(tokens)] > 6:
            cuts = [math.floor(below * n / 4) + 3 for n in range(5)]
            parts = {n: tuple(tokens[cuts[n] : cuts[n + 1]]) for n in range(4) if cuts[n] < cuts[n + 1]}
            if len(parts) > 1:
                fixed = math.ceil(len(parts) / 2)
                found |= {(leaf(tokens), c, *(parts[n] for n in c)) for c in combinations(range(4), fixed) if set(c) <= {*parts}}
        return found

    fits = {line: patterns(line) for line in set(every)}
    texts_of = defaultdict(set)
    for t, ls in lines.items():
        for line in ls:
            for pattern in fits[line]:
                texts_of[pattern].add(t)
    weights = defaultdict(lambda: defaultdict(set))
    for t, ls in lines.items():
        shared = sorted(max(len(texts_of[p]) for p in fits[line]) for line in set(ls))
        for line in set(ls):
            brief = len(line.split(" ")) <= 20
            copies = shared[math.floor((0.25 if brief else 0.5) * len(shared))]
            for p in fits[line]:
                weights[p][t].add(1 if p == line and brief and len(shared) == 1 else 1 / copies)
    recurring = set()
    for p, held in weights.items():
        expected = 0
        if isinstance(p, str) and len(p.split(" ")) <= 8 and words(p):
            own = Counter(words(p))
            expected = math.prod(((seen[w] - n * short[p]) / seen.total()) ** n for w, n in own.items())
            expected *= sum(len(line.split(" ")) == len(p.split(" ")) for line in every)
        if sum(map(sum, held.values())) > 6 + 3 * expected + 1e-6:
            recurring.add(p)
    gone = {line for line in fits if fits[line] & recurring}
    return ["\n".join(line for line in t.split("\n") if not line.strip(" ") or mask(line) not in gone) for t in texts]


def test_equal_plain_loops(spark):
    pick = random.Random(12)
    say = lambda n: " ".join(pick.choices([f"{a}{b}" for a in "bdfgkl" for b in "aeiou"], k=n))
    notices = [say(n) for n in (1, 2, 2, 4, 7, 9, 24)]
    texts = []
    for i in range(300):
        own = [say(pick.choice([1, 2, 3, 9, 12, 30])) for _ in range(pick.randrange(1, 6))]
        own += [f"{n} {i}" if pick.random() < 0.3 else n for n in pick.sample(notices, pick.randrange(4))]
        pick.shuffle(own)
        texts.append("\n".join(own))
        if i % 20 == 0:  # edited copies
            for _ in range(pick.randrange(12)):
                texts.append("\n".join(line if pick.random() < 0.6 else f"{line} {say(1)}" for line in own))
    got = clean(spark, [(i, t, "k", 1) for i, t in enumerate(texts)])
    wanted = plain(texts)
    assert 0.02 < 1 - sum(map(len, wanted)) / sum(map(len, texts)) < 0.5
    assert [got[i] for i in range(len(texts))] == wanted


def test_articles_on_one_line_stay(spark):
    """Copies that differ in a number are no boilerplate; the same length of text as a notice on pages is."""
    pick = random.Random(8)
    say = lambda n: " ".join("".join(pick.choices("abcdefghij", k=7)) for _ in range(n))
    article, notice = say(200), say(60)
    copies = [f"{article} read {i} times" for i in range(20)]
    pages = [[say(9) for _ in range(4)] for _ in range(10)]
    texts = copies + ["\n".join([*own, notice]) for own in pages] + [notice]
    got = clean(spark, [(i, t, "k", 1) for i, t in enumerate(texts)])
    assert [got[i] for i in range(31)] == copies + ["\n".join(own) for own in pages] + [""]


def test_chance_repeats_stay(spark):
    """A word that is common in other lines stands alone on a line now and then; a menu entry does not."""
    pick = random.Random(9)
    say = lambda n: " ".join(pick.choice(["the", "of", *(f"w{chr(97 + i)}x" for i in range(20))]) for _ in range(n))
    texts = [f"{say(60)}\n{'Sitemap' if i % 20 == 1 else say(1 if i % 5 < 3 else 6)}\n{say(70)}" for i in range(400)]
    got = clean(spark, [(i, t, "k", 1) for i, t in enumerate(texts)])
    assert [got[i] for i in range(400)] == [t.replace("Sitemap\n", "") for t in texts]


def test_lines(spark):
    pick = random.Random(6)
    say = lambda n: " ".join(f"{pick.choice('bcdfg')}{pick.choice('aeiou')}{pick.choice('lmnrst')}{chr(97 + pick.randrange(26))}" for _ in range(n))
    texts, expected = [], []
    for i in range(12):
        own = [say(12), "", say(9), say(20)]
        texts.append("\n".join([own[0], NOTICE, own[1], f"Page {i} of 99,  read {i * 7} times", own[2], own[3],
                                f"user session opened for account {say(1)} by the login service"]))
        expected.append("\n".join(own))
    copied = "\n".join(say(15) for _ in range(5))
    near = [copied + "\n" + say(4) for _ in range(30)]
    rare = [say(10) + "\nSeen in six documents only" for _ in range(6)]
    lines = "\n".join(["line"] * 20_000)
    texts += [copied] * 40 + near + rare + [None, "", "\n\n", NOTICE, "x" * 200_000, "y1" * 100_000, f"{lines}\n{NOTICE}"]
    expected += [copied] * 40 + near + rare + [None, "", "\n\n", "", "x" * 200_000, "y1" * 100_000, lines]
    got = clean(spark, [(i, t, "k", 1) for i, t in enumerate(texts)])
    for i, text in enumerate(expected):
        assert got[i] == text, i


def test_pages_with_much_boilerplate(spark):
    pick = random.Random(3)
    say = lambda n: " ".join("".join(pick.choices("abcdefghij", k=7)) for _ in range(n))
    menu = ["Home News Contact", "All rights reserved", "Terms of use"]
    own = [[say(9) for _ in range(5)] for _ in range(20)]
    pages = ["\n".join([*menu[:2], *lines, menu[2]]) for lines in own]
    notices = [f"Your ticket {i} was closed" for i in range(20)]
    copied = [say(12) for _ in range(7)]
    copies = ["\n".join([*copied, say(12)]) for _ in range(20)]
    got = clean(spark, [(i, t, "k", 1) for i, t in enumerate(pages + notices + copies)])
    assert [got[i] for i in range(60)] == ["\n".join(lines) for lines in own] + [""] * 20 + copies


def test_templates_that_share_a_leaf(spark):
    pick = random.Random(5)
    say = lambda n: " ".join("".join(pick.choices("abcdefghij", k=7)) for _ in range(n))
    lines = [f"The request of {say(1)} was closed by the team" for _ in range(30)]
    lines += [f"The request of our customer {say(2)} waits for approval" for _ in range(30)]
    others = [f"The request of {say(6)}" for _ in range(20)]
    own = [say(9) for _ in range(80)]
    # Copies with a changed word in every line are no templates.
    copied = [say(12).split() for _ in range(8)]
    change = lambda words, at: " ".join([*words[:at], say(1), *words[at + 1 :]])
    copies = ["\n".join(change(words, pick.randrange(3, 12)) for words in copied) for _ in range(30)]
    texts = [f"{a}\n{b}" for a, b in zip(own, lines + others, strict=True)] + copies
    got = clean(spark, [(i, t, "k", 1) for i, t in enumerate(texts)])
    assert [got[i] for i in range(110)] == own[:60] + texts[60:]


def test_empty_table(spark):
    assert clean(spark, []) == {}
