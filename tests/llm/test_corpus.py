"""Corpus operators on small tables that the tests build, compared with plain
Python versions. All texts are made up for the tests."""

import hashlib
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlab.llm import (
    bpe,
    exact_dedup,
    html_text,
    jobs,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_files,
    toxicity,
)
from cohortlab.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, id long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(draw, n):
    return " ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(n))


def corpus(draw, n=60):
    """Texts with exact, near and partial copies, and odd ones."""
    texts = [prose(draw, draw.choice((3, 40, 120))) for _ in range(n)]
    passage = prose(draw, 40)
    for i in range(0, n, 5):
        texts.append(texts[i].upper() if i % 2 else texts[i])
        words = texts[i].split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
        texts.append(prose(draw, 10) + " " + passage + " " + prose(draw, 10))
    return texts + [None, "", " \n\t", "one", "é" * 300, "x" * 5000, "a b a b a b a b", "line\nline\nline here\n"]


@pytest.fixture(scope="module")
def texts():
    return corpus(random.Random(5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", i, i, -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null identifiers and repeated rows."""
    rows = [(None, "some text", None, None, None, 1, 1), (None, None, None, None, None, 1, 1)] + [(1, "same text here", "en", "s", 3, 1, 1)] * 3
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_measures_match_plain_counts(docs, texts):
    found = by_id(quality_rules.judge_quality(docs))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:]))
        times, covered = Counter(windows), set()
        for at, window in enumerate(windows):
            if times[window] > 1:
                covered |= {at, at + 1, at + 2}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][m] for m in quality_rules.MEASURES) == expected
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert found[i]["base_failed"] == failed
        assert not (failed and found[i]["kept"])
    assert any(r["kept"] for r in found.values())


def test_rule_order_never_changes_a_verdict(docs):
    measured = quality_rules.measure_texts(docs.withColumn("text", F.coalesce("text", F.lit(""))))
    verdicts = [
        measured.select("doc_id", quality_rules.passes(rules).alias("kept")).orderBy("doc_id").collect()
        for rules in (list(quality_rules.RULES), list(quality_rules.RULES[::-1]))
    ]
    assert verdicts[0] == verdicts[1]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(docs, texts, keep):
    lower = lambda t: (t or "").encode().lower()
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(lower(text), []).append(i)
    found = by_id(exact_dedup.exact_duplicates(docs, keep=keep))
    for key, members in groups.items():
        best = min(members) if keep == "smallest" else max(members)
        for i in members:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (best, len(members), i == best)
            assert bytes(found[i]["digest"]) == hashlib.sha256(key).digest()


def test_merging_runs_in_many_rounds_equals_one(spark):
    runs = spark.range(1000).select((F.col("id") % 37).alias("run"), F.col("id"), F.lit(5).alias("n_bytes"), (F.col("id") % 10).cast("string").cast("binary").alias("digest"))
    merged = exact_dedup.merge_runs(runs, fan_in=2).collect()
    assert sorted((r["keep_id"], r["group_size"]) for r in merged) == [(i, 100) for i in range(10)]


def test_dropping_exact_copies_leaves_one_of_repeated_rows(odd):
    left = exact_dedup.drop_exact_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(r["text"] or "" for r in left.collect()) == ["", "same text here", "some text"]


def test_dropping_exact_copies_keeps_other_texts_of_an_identifier(spark):
    rows = [(5, "first text"), (5, "Second text"), (3, "second text"), (None, "second text"), (7, "third text")]
    left = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in left.collect()} == {(5, "first text"), (3, "second text"), (7, "third text")}


def brute_near(texts, words, percent):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


@pytest.mark.parametrize("block_sets", [2, near_dedup.BLOCK_SETS])
def test_near_duplicates(spark, texts, block_sets):
    draw = random.Random(3)
    base = prose(draw, 80).split()
    chain = []
    for i in range(0, 60, 2):  # each differs a little from the one before, much from the first
        base[i] = f"new{i}"
        chain.append(" ".join(base))
    every = texts + chain
    table = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string").repartition(4)
    sets, group = brute_near(every, 4, 80)
    found = by_id(near_dedup.near_duplicates(table, words=4, percent=80, block_sets=block_sets))
    for i in range(len(every)):
        assert (found[i]["n_shingles"], found[i]["component_id"], found[i]["kept"]) == (len(sets[i]), group[i], group[i] == i)


def test_signatures_are_joined_by_sorting(spark):
    """However small Spark takes them for, they never pass through its driver."""
    sets = spark.range(50).select("id", F.array_repeat(F.lit(1), near_dedup.COORDINATES).alias("signature"))
    postings = near_dedup._kept_postings(sets)
    plan = postings._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert postings.select("id").distinct().count() == 50


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    assert {r["component"] for r in components(links).collect()} == {0}


def test_repeated_passages(docs, texts):
    seen, found = set(), by_id(substring_dedup.remove_repeated_passages(docs))
    removed = 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - substring_dedup.PASSAGE + 1):
            passage = data[start : start + substring_dedup.PASSAGE]
            if passage in seen:
                gone[start : start + substring_dedup.PASSAGE] = True
            seen.add(passage)
        assert bytes(found[i]["kept"]) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert found[i]["n_removed"] == gone.sum()
        removed += gone.sum()
    assert removed > 5000


def test_levels_know_every_earlier_key():
    draw, levels, seen = np.random.default_rng(1), substring_dedup.SortedLevels(), set()
    for _ in range(40):
        keys = draw.integers(0, 3000, 100).astype(np.uint64)
        expected = []
        for key in keys.tolist():
            expected.append(key in seen)
            seen.add(key)
        assert levels.repeated(keys).tolist() == expected
    assert len(levels.levels) < 12


def test_targets_share_all_words_and_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 90)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    total, caps, weights = 1600, {"a": 30, "b": 3000, "c": 1500, None: 270}, {"a": 5, "b": 2, "c": 1, None: 5}
    target, left = {}, dict(weights)
    while left:
        level = (total - sum(target.values())) / sum(left.values())
        full = [s for s in left if left[s] * level > caps[s]]
        if not full:
            target |= {s: w * level for s, w in left.items()}
            break
        for s in full:
            target[s] = caps[s]
            del left[s]
    assert found == pytest.approx(target)


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(("a", "b", "b", "b", None)), i) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mixed = mixing.mix_sources(table)
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) <= 20
    assert mixed.filter("taken > 3 * size").isEmpty()
    again = by_id(mixing.mix_sources(table.repartition(7)))
    assert by_id(mixed) == again


def test_encoding_equals_the_library(spark, texts, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    draw = random.Random(4)
    pieces = [" ", "  ", "\n", "\t", "a", "'s", "é", "12", "!?", "<|endoftext|>", "　", "\xa0", "the", "\r\n", "漢字", "🙂", "\x1c", "aaaaaaaaa"]
    every = texts + ["".join(draw.choices(pieces, k=draw.randint(0, 15))) for _ in range(500)]
    table = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")
    found = by_id(bpe.encode_texts(table, tokenizer_file))
    for i, text in enumerate(every):
        assert found[i]["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["decoded"] == (text or "")
    # Token files hold the same ids, and single documents can be read alone.
    folder = f"file://{spark.conf.get('spark.checkpoint.dir')}/token_files_test"
    index = token_files.write_token_files(table, folder, tokenizer_file, end_id=2)
    stored = by_id(token_files.read_token_files(index, folder), "id")
    start = 0
    for i in range(len(every)):
        assert np.frombuffer(stored[i]["ids"], "<u4").tolist() == found[i]["ids"] + [2]
        assert stored[i]["start"] == start
        start += stored[i]["n_tokens"]
    one = token_files.read_token_files(index.filter("id = 17"), folder).collect()
    assert [bytes(r["ids"]) for r in one] == [bytes(stored[17]["ids"])]


def test_remembered_pieces_are_not_encoded_again(tokenizer_file, monkeypatch):
    long = "x" * 100
    texts = ["", " ", "one two two  three", f"a {long} b\n c", "two three one", "\u3000 d e"]
    tokenizer = token_files.BatchTokenizer(tokenizer_file)
    plain = [np.array(tokenizer.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    encoded, encode = [], tokenizer._encode_pieces
    monkeypatch.setattr(tokenizer, "_encode_pieces", lambda pieces: encoded.append(sorted(pieces)) or encode(pieces))
    for _ in range(2):
        assert tokenizer(texts) == plain
    assert len(encoded[0]) == len(set(encoded[0])) and encoded[1] == [long]
    monkeypatch.setattr(tokenizer, "PIECES", 0)  # nothing more is remembered
    for _ in range(2):
        assert tokenizer(["new two new"]) == [np.array(tokenizer.tokenizer.encode("new two new").ids, "<u4").tobytes()]
    assert encoded[2:] == [["new"], ["new"]]


def test_token_files_remember_pieces_up_to_the_limit(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files.BatchTokenizer, "PIECES", 5)
    tokenizer = token_files.BatchTokenizer(tokenizer_file)
    made = []
    encode = tokenizer._encode_pieces
    monkeypatch.setattr(tokenizer, "_encode_pieces", lambda pieces: made.append(pieces) or encode(pieces))
    batches = [["a b c", "", "b  c d "], ["x c b e f g h"], ["y h g f e d c b"]]
    plain = bpe.PieceEncoder(tokenizer_file)
    for texts in batches:
        assert tokenizer(texts) == [plain.encode(text) for text in texts]
    assert len(tokenizer.known) == len(tokenizer.known_ids) == 5
    assert not set(made[0]) & set(made[1])



def test_merging_with_and_without_spaces(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in json.load(file)["model"]["merges"]]
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    encoder = bpe.PieceEncoder(tokenizer_file)
    word = "thethethereinafterwardsss" * 20
    symbols = list(word)
    while pairs := [(ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]:
        _, i = min(pairs)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    merged = encoder.merge([encoder.byte_ids[b] for b in word.encode()])
    assert [encoder.token_bytes[i].decode() for i in merged] == symbols


def test_toxicity_of_unseen_forms_and_long_texts(spark):
    draw = random.Random(6)
    insult = lambda: "grobn" + draw.choice("aeiou") + draw.choice("rstln")  # an invented insult with endings
    rows = []
    for i in range(800):
        words = prose(draw, draw.choice((20, 400))).split()
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            words[draw.randrange(len(words))] = insult()
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labelled = table.filter("doc_id < 600").withColumn("calibrate", F.col("doc_id") % 4 == 0)
    model = toxicity.fit_toxicity(labelled)
    found = toxicity.score_toxicity(table.filter("doc_id >= 600"), model).join(table, "doc_id")
    assert found.filter("predicted != toxic").count() <= 4
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "grobnar grobnes grobnil")], "doc_id long, text string")
    assert {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(odd, model).collect()} == {1: 0, 2: 0, None: 1}


def test_long_clean_texts_of_each_language_are_not_toxic(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labelled = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter(F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    # Made up for the test: thirty clean documents of a language in one text.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("doc_id"))
    long = labelled.filter("toxic = 0").withColumn("part", F.floor(place / 30)).groupBy("lang", "part").agg(
        F.concat_ws(" ", F.collect_list("text")).alias("text")
    ).select(F.concat_ws(" ", "lang", "part").alias("doc_id"), "text")
    model = jobs.train_toxicity(spark, docs, folder)
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(long, model).collect()}
    assert {name[:2] for name in found} == {"de", "en", "es", "fr"} and not any(found.values())
    judged = toxicity.score_toxicity(labelled, model).join(labelled.select("doc_id", "toxic"), "doc_id")
    assert judged.filter("predicted != toxic").count() <= 0.02 * judged.count()


def test_no_counted_word_loses_its_counts(spark, monkeypatch):
    # Invented words: rare insults begin like ordinary words, so only their own counts tell.
    monkeypatch.setattr(toxicity, "FREQUENT_WORDS", 10, raising=False)
    insults, n = [], 0
    common = {toxicity.word_keys(f"word{i}")[0] & 0xFFFFF for i in range(60_000)}
    while len(insults) < 20:
        n += 1
        if toxicity.word_keys(f"wordx{n}")[0] & 0xFFFFF in common:
            insults.append(f"wordx{n}")
    rows = [(i, " ".join(f"word{j}" for j in range(i % 100 * 600, i % 100 * 600 + 600)), 0) for i in range(600)]
    rows += [(1000 + i, " ".join([*insults[i % 20 : i % 20 + 1] * 3, *(f"word{j}" for j in range(i * 50, i * 50 + 50))]), 1) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.withColumn("calibrate", F.lit(False)))
    asked = spark.createDataFrame([(w, f"{w} word1 word2") for w in [*insults, "word5", "wordy"]], "doc_id string, text string")
    means = {r["doc_id"]: r["mean"] for r in toxicity.word_means(asked, model, ["doc_id"]).collect()}
    assert len(means) == 22 and min(means[w] for w in insults) > max(means["word5"], means["wordy"])


def test_toxic_stage_parts_texts_without_or_with_one_identifier(spark, tmp_path):
    draw = random.Random(7)
    rows = [(i, prose(draw, 60) + " grobnar grobnes grobnil" * (i % 5 == 0)) for i in range(600)]  # invented insults
    extra = [(n, prose(draw, 60) + end) for n in (None, 9001) for end in ("", " grobnar grobnes grobnil")]
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows + extra, "doc_id long, text string"), str(tmp_path))
    found = {(r["doc_id"], r["text"]) for r in left.filter("doc_id IS NULL OR doc_id = 9001").collect()}
    assert found == {extra[0], extra[2]}


def test_mixing_stage_takes_documents_without_or_with_one_identifier(spark):
    draw = random.Random(9)
    rows = [(None if i % 10 == 0 else i // 2, prose(draw, 30), f"s{i % 3}") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    asked, got = Counter(), Counter()
    for r in mixing.mix_sources(table).collect():
        asked[r["doc_id"], r["source"]] += r["copies"]
    for r in corpus_pipeline.mix(spark, table, "").collect():
        got[r["doc_id"], r["source"]] += 1
    assert got == +asked and any(i is None for i, _ in got)


def test_quality_classifier_on_held_out_documents(spark):
    draw = random.Random(8)
    rows = [(i, prose(draw, 80) if i % 4 else "BUY!!! " * 30 + prose(draw, 20).upper(), "en", f"s{i % 4}", 400, int(i % 4 > 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality int")
    labels = table.filter("doc_id < 300").select("doc_id", "quality")
    found = quality_classifier.classify_quality(table.drop("quality"), labels).join(table, "doc_id").filter("doc_id >= 300")
    assert found.filter("kept != (quality = 1)").count() <= 6


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'><p>We use cookies.</p></div><article><h1>Title &amp; more</h1><p>First\n <b>para</b>graph.<br>Next&nbsp;line."
        "<p>Second.</p><div class='ad'>Buy now</div><p>Third.</p></article><section class='comments'><div class='comment'><p>I liked this article a lot.</p>"
        "</div></section><form><label>Mail</label></form><footer>&copy; us</footer>"
    )
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav>x</nav>"), (5, "u", "<article><p>Cut off he")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Title & more\n\nFirst paragraph. Next line.\n\nSecond.\n\nThird.", 2: "", 3: "", 4: "", 5: "Cut off he"}


OPERATORS = {
    "judge_quality": quality_rules.judge_quality,
    "exact_duplicates": exact_dedup.exact_duplicates,
    "drop_exact_duplicates": exact_dedup.drop_exact_duplicates,
    "near_duplicates": near_dedup.near_duplicates,
    "remove_repeated_passages": substring_dedup.remove_repeated_passages,
    "mix_sources": mixing.mix_sources,
    "classify_quality": lambda d: quality_classifier.classify_quality(d, d.select("doc_id", F.lit(1).alias("quality"))),
    "score_toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d.withColumn("toxic", F.lit(0)).withColumn("calibrate", F.lit(False)))),
    "extract_main_text": lambda d: html_text.extract_main_text(d, "doc_id", "text", ("source",)),
    "encode_texts": lambda d: bpe.encode_texts(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_odd_rows(empty, odd, name):
    assert OPERATORS[name](empty).count() == 0
    assert OPERATORS[name](odd).count() == (3 if name == "drop_exact_duplicates" else 5)
