"""Operators on documents against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens.llm import ngram_join
from spendlens.llm.components import connected_components
from spendlens.llm.decontaminate import find_leaks
from spendlens.llm.language_id import identify_languages
from spendlens.llm.mixing import mix_sources, take_mix
from spendlens.llm.ngram_join import SLOTS, jaccard_groups, range_keys
from spendlens.llm.pii import find_personal_data, find_spans
from spendlens.llm.quality import score_quality, train
from spendlens.llm.substring_dedup import COVERS, remove_repeats
from spendlens.llm.token_files import WordEncoder, read_token_files, write_token_files

SPEC = "doc_id long, text string, lang string, source string, size long, place string, mix_plan int"


def rows():
    """Random texts, exact and near copies, a shared passage, and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdé", k=draw.randint(1, 4)))
    shared, base = [word() for _ in range(50)], [word() for _ in range(120)]
    texts = [None, "", " \t\n", "one", "One two  three", "ONE two three", "x " * 200, "long" * 5000]
    texts += [" ".join(word() for _ in range(draw.randint(1, 150))) for _ in range(20)]
    texts += [" ".join([word() for _ in range(30)] + shared + [word() for _ in range(9)]) for _ in range(4)]
    for k in range(12):
        near = list(base)
        near[10 * k % 120] = word()
        texts += [" ".join(near), "\n".join(base)]
    # Columns whose names the operators use themselves must not disturb them.
    return [(i, t, "en", [None, "a", "b", "c"][i % 4 if i % 3 else 1], 9, "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SPEC).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SPEC)


def words(text):
    return (text or "").encode().split()


def test_difference_covers():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [1, 8, 35])
def test_repeated_windows_are_removed(docs, width):
    texts = {r[0]: words(r[1]) for r in rows()}
    seen = Counter(tuple(w[i : i + width]) for w in texts.values() for i in range(len(w) - width + 1))
    for row in remove_repeats(docs, width).collect():
        own = texts[row.doc_id]
        gone = {k for i in range(len(own) - width + 1) if seen[tuple(own[i : i + width])] > 1 for k in range(i, i + width)}
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(own), len(gone), hashlib.sha256(kept).hexdigest())


def test_unrelated_sets_share_no_key():
    """At 80%, sets have about as many shingles as ranges, so some need several ways to cut them."""
    draw, none = np.random.default_rng(8), np.zeros(SLOTS, bool)
    sets = [np.unique(draw.integers(0, 1 << 64, draw.integers(26, 97), np.uint64)) for _ in range(20000)]
    keys = np.concatenate([np.unique(range_keys(s, 80, none)) for s in sets])
    assert len(np.unique(keys)) == len(keys)


def test_linked_sets_share_a_key():
    draw, none = np.random.default_rng(9), np.zeros(SLOTS, bool)
    none[::3] = True  # a third of all shingles count as common
    for size in [*range(5, 120)] * 10:
        own = draw.integers(0, 1 << 64, size, np.uint64)
        kept = int(np.ceil(0.8 * size))  # a subset of four fifths is linked just so
        assert np.intersect1d(range_keys(np.sort(own), 80, none), range_keys(np.sort(own[:kept]), 80, none)).size


def test_sketches_never_differ_more_than_their_sets():
    draw = np.random.default_rng(10)
    for size in (0, 1, 7, 60, 400, 3000):
        own = draw.integers(0, 1 << 64, size, np.uint64)
        near, far = np.append(own[size // 9 :], draw.integers(0, 1 << 64, size // 9, np.uint64)), draw.integers(0, 1 << 64, size + 1, np.uint64)
        sets = [own, near, far]
        differ = ngram_join.differing_bits([np.frombuffer(ngram_join.sketch(s), np.uint8) for s in sets])
        assert all(differ[i, k] <= len(np.setxor1d(a, b)) for i, a in enumerate(sets) for k, b in enumerate(sets))


def test_texts_chained_by_passages_are_not_all_compared(spark, monkeypatch):
    """A part of 40 different texts and two near copies: only the near copies need a whole comparison."""
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    draw = np.random.default_rng(11)
    sets = [draw.integers(0, 1 << 64, 200, np.uint64) for _ in range(41)]
    sets.append(np.append(sets[40][10:], draw.integers(0, 1 << 64, 10, np.uint64)))
    rows = [(i, len(s), bytearray(ngram_join.sketch(s)), 0) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "doc_id long, n_shingles long, sketch binary, part long")
    left = ngram_join.narrowed(members.drop("sketch"), members.drop("part"), 80)
    assert sorted(r.doc_id for r in left.collect()) == [40, 41]


@pytest.mark.parametrize(("width", "percent", "block"), [(4, 85, 1024), (5, 80, 1024), (2, 60, 3), (1, 50, 2), (5, 100, 2)])
def test_jaccard_groups(docs, monkeypatch, width, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)  # small ones cut even small groups
    def shingles(text):
        own = [w.lower() for w in words(text)]
        return {tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} if own else set()

    sets = {r[0]: shingles(r[1]) for r in rows()}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs, width, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_mix_reaches_its_targets(docs):
    mixed = mix_sources(docs).toPandas()
    size = {r[0]: len(words(r[1])) for r in rows()}
    assert dict(zip(mixed.doc_id, mixed["size"], strict=True)) == size
    assert (mixed.taken <= 3 * mixed["size"]).all()
    for _, part in mixed.groupby("source", dropna=False):
        assert part["size"].sum() == part.source_size.iloc[0]
        assert abs(part.taken.sum() - part.target.iloc[0]) <= part["size"].max()
        assert part.target.iloc[0] <= 3 * part.source_size.iloc[0] + 1e-6
    assert abs(mixed.groupby("source", dropna=False).target.first().sum() - sum(size.values())) < 1e-6
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    again = Counter(r.doc_id for r in taken.collect())
    assert all(again[i] * s == t for i, s, t in zip(mixed.doc_id, mixed["size"], mixed.taken, strict=True))


def test_mix_keeps_documents_of_sources_without_words(spark):
    texts = [(1, "a", "one two three"), (2, "a", "four five"), (3, "b", None), (4, "b", " \n"), (5, None, "")]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string")
    mixed = {r.doc_id: (r["size"], r.source_size, r.target, r.taken) for r in mix_sources(docs).collect()}
    assert mixed == {1: (3, 5, 5, 3), 2: (2, 5, 5, 2), **{i: (0, 0, 0, 0) for i in (3, 4, 5)}}
    assert sorted(r.doc_id for r in take_mix(docs).collect()) == [1, 2]


def test_words_are_tokenized_as_in_their_text(tokenizer):
    texts = ["", " ", "a", " a", "a ", "a  b c", "a\n b c", "a b\n\n", "x <|endoftext|> y z", "a \x1c b", "don't we'll é", "a\tc \u2003d", None]
    encoder = WordEncoder(tokenizer)
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert encoder.encode(pa.array([], pa.string())) == []


def test_simple_words_need_only_the_merges(tokenizer):
    encoder = WordEncoder(tokenizer)
    simple = ["word", "Größe,", "end.\nNext", "(a1b2)", "x=3;", "50%", "--", "Ærø!!", "e.g.,\n7th"]
    assert all(map(encoder.mergeable.fullmatch, simple))
    text = " " + " ".join(simple)
    assert np.frombuffer(encoder.merged(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert not any(map(encoder.mergeable.fullmatch, ["don't", "a<|endoftext|>", "a\n\nb", "a\n", "\u4e16", "a\tb", ""]))


def test_token_files_round_trip(docs, tokenizer):
    folder, index = write_token_files(docs, tokenizer)
    got = sorted(read_token_files(folder, index).collect())
    plain = WordEncoder(tokenizer).tokenizer
    at = 0
    for row, (doc_id, text, *_) in zip(got, rows(), strict=True):
        count = len(plain.encode(text or "", add_special_tokens=False).ids) + 1
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, count)
        at += count


def test_leaks_with_other_values(spark):
    # A made-up question; the first document fills its slots anew, the second does so inconsistently.
    item = "a train leaves Paris at 9 and goes 80 km to reach Rome then it turns back to Paris with 80 people"
    other = item.replace("Paris", "Oslo").replace("80", "95")
    texts = [f"so {other} indeed", f"so {other.replace('Oslo with', 'Bonn with')} ok".replace("back to Oslo", "back to Bonn"), "nothing to see here at all today", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()] == [(0, 7)]


def leaks(spark, item, *texts):
    """Run length found of the item in each text that holds it, by the text's position."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    return {r.doc_id: r.run_words for r in find_leaks(docs, bench).collect()}


def test_a_repeated_phrase_is_no_leak(spark):
    # Made-up texts: five words of the item again and again; then all of it.
    item = "one day an old sailor told them where his ship had gone"
    phrase = "an old sailor told them"
    assert leaks(spark, item, f"{phrase} this, and " * 9, f"{phrase} that; {item}") == {1: 12}


def test_leaks_with_changed_words(spark):
    # Made-up passages of 30 words; two or three words of the copies are replaced.
    item = [f"w{chr(97 + k % 26)}{k // 26 * 'x'}" for k in range(30)]
    edited = lambda *at: " ".join("other" if k in at else w for k, w in enumerate(item))
    assert leaks(spark, " ".join(item), edited(3, 20), edited(3, 17, 24), edited(12, 25)) == {0: 16, 1: 13}
    # A list of values in the middle, filled anew; in the second text an ordinary word stands among them.
    values = "we took the road past 4 5 6 7 8 9 10 11 12 and came home late again"
    anew = values.replace("4 5 6", "31 32 33")
    assert leaks(spark, values + " by bus or by train", anew, anew.replace("8", "eight")) == {0: 19}


def test_leaks_in_another_case(spark):
    # A made-up question with many capitalised words, and one of values only.
    item = "When Anna met Bert in Rome they saw Carl and Dora. Then Emil came with Fritz to Oslo"
    assert leaks(spark, item, item.lower(), item.upper(), item.replace("Then", "then"), "when anna met") == {0: 18, 1: 18, 2: 18}
    assert leaks(spark, "Anna 5 km Bert 7 kg", "so ANNA 5 km bert 7 kg", "Carl 6 km Dora 8 kg") == {0: 6}


def test_leaks_with_a_value_filled_in_two_ways(spark):
    # Made-up questions; equal numbers become different ones, or only one of two equal words is changed.
    item = "a boy has 3 apples in his bag and his sister who lives next door to him keeps on her old table 3 pears"
    texts = item.replace("3 apples", "5 apples").replace("3 pears", "7 pears"), item.replace("3 pears", "7 pears")
    assert leaks(spark, item, *texts) == {0: 18, 1: 22}
    item = "The cat sat on that mat all day long while it was raining outside. The dog slept"
    assert leaks(spark, item, item.replace("The dog", "Our dog")) == {0: 14}


def test_personal_data():
    # All of these values are made up; the card and account numbers only have valid check digits.
    text = "mail x.y@example.com, host 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111, +1 (555) 555-0100, IBAN GB82 WEST 1234 5698 7654 32"
    found = {(s.kind, text[s.start : s.end]) for s in find_spans(text)}
    assert {("email", "x.y@example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")} <= found
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found and not any("256" in t for _, t in found)
    assert find_spans(None) == find_spans("") == find_spans("no data, 1 2 3 @ all") == []


def test_language_and_quality(spark):
    draw = random.Random(3)
    vocabulary = {"en": "the cat sat on this mat with those others".split(), "de": "der hund lief durch einen wald und schlief".split()}
    texts = [(i, " ".join(draw.choices(vocabulary[k], k=40)) + (" #%$!" * 40 if i % 3 == 0 else ""), k) for i, k in enumerate(["en", "de"] * 40)]
    docs = spark.createDataFrame([*texts, (100, None, "en"), (101, "12 !", None), (102, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 50")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in texts) and {found[i].lang_pred for i in (100, 101, 102)} == {"und"}
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in score_quality(docs, train(docs, labels.where("doc_id < 50"))).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 != 0) for i, *_ in texts) and len(scores) == 83


def test_empty_tables(empty, tokenizer):
    bench = empty.select(F.col("doc_id").alias("item_id"), "text")
    labels = empty.select("doc_id", F.lit(1).alias("quality"))
    results = [remove_repeats(empty), jaccard_groups(empty), mix_sources(empty), take_mix(empty), find_leaks(empty, bench)]
    results += [find_personal_data(empty), identify_languages(empty, empty), score_quality(empty, train(empty, labels))]
    results.append(read_token_files(*write_token_files(empty, tokenizer)))
    assert [r.count() for r in results] == [0] * 9


def test_size_estimates_stay_small_over_many_rounds(spark, capsys):
    path = spark.range(60).selectExpr("id * 7 % 61 as a", "(id + 1) * 7 % 61 as b")
    groups = connected_components(path)
    assert {tuple(r) for r in groups.collect()} == {(i, 0) for i in range(61)}
    groups.explain("cost")
    assert "E+" not in capsys.readouterr().out  # how Spark writes estimates beyond any unit
