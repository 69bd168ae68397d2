"""Results of the jobs on stored tables, against plain Python over the same rows."""

import hashlib
import os
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlab.llm import jobs

sha256 = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir):
    """``{doc_id: text as bytes}`` in ascending order, null as empty."""
    rows = duckdb.execute(f"SELECT doc_id, text FROM '{small_dir}/documents.parquet' ORDER BY doc_id").fetchall()
    return {i: (t or "").encode() for i, t in rows}


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_copies(spark, small_dir, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text.lower()].append(i)  # bytes.lower() touches A-Z only
    expected = {i: (max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    found = jobs.group_exact_copies(spark, small_dir)
    assert by_id(found, "keep_id", "group_size", "kept", "text_sha256") == expected


def test_token_ids_and_files(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoded, stored, start = {}, {}, 0
    for i, text in texts.items():
        ids = tokenizer.encode(text.decode(), add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        encoded[i] = len(ids), sha256(",".join(map(str, ids)).encode()), sha256(decoded.encode())
        stored[i] = start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        start += len(ids) + 1
    assert by_id(jobs.encode_documents(spark, small_dir), "n_tokens", "ids_sha256", "decoded_sha256") == encoded
    assert by_id(jobs.store_token_ids(spark, small_dir), "start", "n_tokens", "ids_crc32") == stored


def test_near_copies(spark, small_dir, texts):
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = list(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    expected = {i: (len(sets[i]), root(i), root(i) == i) for i in ids}
    assert by_id(jobs.group_near_copies(spark, small_dir), "n_shingles", "component_id", "kept") == expected


def test_repeated_passages(spark, small_dir, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        removed = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 99):
            piece = text[k : k + 100]
            if piece in seen:
                removed[k : k + 100] = True
            seen.add(piece)
        spans = int((removed[:-1] & ~np.concatenate([[False], removed[:-2]])).sum()) if text else 0
        kept = bytes(b for b, gone in zip(text, removed) if not gone)
        expected[i] = len(text), int(removed.sum()), spans, sha256(kept)
    assert by_id(jobs.remove_repeats(spark, small_dir), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_mix_targets(spark, small_dir, texts):
    sources = dict(duckdb.execute(f"SELECT doc_id, source FROM '{small_dir}/documents.parquet'").fetchall())
    sizes, total = {i: len(t.split()) for i, t in texts.items()}, defaultdict(int)
    for i, n in sizes.items():
        total[sources[i]] += n
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    target, left, open_ = {}, sum(total.values()), set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * total[s]}
        target |= {s: 3 * total[s] for s in full} if full else share
        left -= sum(3 * total[s] for s in full)
        open_ = open_ - full if full else set()
    found = by_id(jobs.mix_documents(spark, small_dir), "size", "source_size", "target", "taken")
    assert found.keys() == texts.keys()
    for i, (size, source_size, goal, taken) in found.items():
        assert (size, source_size) == (sizes[i], total[sources[i]])
        assert goal == pytest.approx(target[sources[i]])
        assert 0 <= taken <= 3 * size


def test_article_lengths(spark, small_dir):
    rows = jobs.extract_articles(spark, small_dir).collect()
    pages = duckdb.execute(f"SELECT count(*) FROM '{small_dir}/pages.parquet'").fetchone()[0]
    assert len({r.page_id for r in rows}) == len(rows) == pages
    assert all(r.n_chars == len(r.text) for r in rows) and any(r.n_chars for r in rows)
