"""Source divergence against plain sums over all terms. Texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from cohortlab.llm import source_divergence as operator
from cohortlab.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, id long, term string, value string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_divergence(docs, min_docs, top):
    in_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall(lower(text))
        in_docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    rows = set()
    for lang, seen in in_docs.items():
        kept = [t for t, n in seen.items() if n >= min_docs]
        of = {source: c for (name, source), c in counts.items() if name == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

        usual, own = shares(sum(of.values(), Counter())), {source: shares(c) for source, c in of.items()}
        for source, p in own.items():
            pairs = [(-sum(map(apart, p, q)), other) for other, q in own.items() if other != source]
            terms = [(-apart(x, y), t) for t, x, y in zip(kept, p, usual) if of[source][t] and x > y]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return rows


def test_divergence_matches_plain_sums(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéß漢", k=draw.randint(1, 3))) for _ in range(300)]
    docs = []
    for i in range(400):
        source = draw.choice(("a", "b", "c", "é", None, ""))
        some = words[: 150 + 30 * "abc".find(source or "a")]
        text = "".join(draw.choice(some) + draw.choice((" ", "-", "1", ". ", "\n")) for _ in range(draw.randint(0, 40)))
        docs.append((draw.choice((text, text.upper(), text)) or None, draw.choice(("en", "en", "x y", None)), source))
    docs += [("only here", "rare", "a"), ("and there", "rare", "b"), (None, "lone", None), ("?!", "en", "wordless")]
    table = spark.createDataFrame([(i, *d, -i, "t", "v") for i, d in enumerate(docs)], SCHEMA).repartition(4)
    found = [tuple(r) for r in source_divergence(table, min_docs=5, top_terms=4).collect()]
    expected = plain_divergence(docs, 5, 4)
    assert len(found) == len(expected) and set(found) == expected
    assert ("rare", "a", "pair", "b", 0, 1) in expected


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_task_passes_counts_on_before_it_holds_many(monkeypatch):
    texts = ["Éa b-B", None, "b\x0bc 漢"] * 600
    rows = pa.record_batch([["en"] * 1800, ["a", "a", "b"] * 600, texts], ["lang", "source", "text"])
    monkeypatch.setattr(operator, "HELD_COUNTS", 3)
    passed = [batch.to_pylist() for batch in operator._count_in_task(iter([rows]))]
    assert len(passed) == 5
    sums = Counter()
    for row in (row for batch in passed for row in batch):
        sums.update({(row["source"], row["term"].decode(), column): row[column] for column in ("n", "docs")})
    expected = {("a", "Éa"): (600, 600), ("a", "b"): (1200, 600), ("b", "b"): (600, 600), ("b", "c"): (600, 600), ("b", "漢"): (600, 600)}
    assert sums == {(*key, column): n for key, both in expected.items() for column, n in zip(("n", "docs"), both)}
