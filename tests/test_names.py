"""Names meant by filed texts, against a plain edit distance over all names."""

import random

import pytest

from voltstar import domain
from voltstar.operators.names import resolve_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(text):
    return " ".join(text.split()).lower()


@pytest.mark.parametrize("deletions", [1, 2, 3])
def test_candidates_equal_those_of_a_full_comparison(spark, deletions):
    pick = random.Random(deletions)
    names = [("disco", n) for n in domain.DISCO_REGION] + [("state", n) for n in ("Edo", "Oyo", "Ogun", "Osun", "Kogi", "Kano", "Nasarawa", "Nassarawa")]
    texts = [None, "", " ", "x" * 5000, "Ọyọ", "EDO", "Kano  Disco", " Ikeja\tDisCo ", "Og", "Ono"]
    for _, name in names * 6:  # made-up misspellings
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(name) + 1)
            name = name[:at] + pick.choice(["", "a", "é", " "]) + name[at + pick.randrange(2):]
        texts.append(name)
    filed = [(kind, t) for t in texts for kind in ("disco", "state")] * 2
    want = set()
    for kind, text in filed:
        listed = [n for k, n in names if k == kind]
        if text is None or text in listed:
            continue
        away = {n: edits(plain(text), plain(n)) for n in listed} if len(text) < 100 else {}
        least = min(away.values(), default=99)
        found = [n for n in away if away[n] == least <= deletions]
        want |= {(kind, text, n, least, len(found), filed.count((kind, text))) for n in found} or {(kind, text, None, None, 0, filed.count((kind, text)))}
    tables = spark.createDataFrame(filed, "kind string, filed_text string"), spark.createDataFrame(names, "kind string, name string")
    got = [tuple(r) for r in resolve_names(*tables, max_distance=deletions).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert any(r[4] > 1 for r in got) and any(r[4] == 0 for r in got)
