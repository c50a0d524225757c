"""Search, token ids and conversation repair against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm import conversations, lexical_search
from spendlens.llm.conversations import apply_repairs, cheapest_edits, plan_repairs
from spendlens.llm.lexical_search import rank_documents
from spendlens.llm.pair_index import decode_ids, encode_texts

SPEC = "doc_id long, text string, score int, ids string, n int"


def texts():
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abé1", k=draw.randint(1, 3)))
    out = [None, "", " \n", "Ab", "ab, AB-ab", "it's <|endoftext|> 's  x", "a" * 3000, "'ll" * 50 + " \t 's\n 've", "\0\x7f ½ 五五 😀"]
    return out + [draw.choice([" ", "  ", ", "]).join(word() for _ in range(draw.randint(1, 90))) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, (9, texts()[9], 1, "x", 2), (None, "ab ab", 1, "x", 2)], SPEC).repartition(3)


def plain_ranking(docs, items, top):
    split = lambda text: [t.lower() if t.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), t)
                          for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    own = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    own = [(doc_id, c) for doc_id, c in own if c]
    count, every = len(own), sum(sum(c.values()) for _, c in own)
    holding = Counter(t for _, c in own for t in c)
    out = set()
    for item, text in items:
        found = []
        for doc_id, c in own:
            m = 75 + 25 * sum(c.values()) * count // every
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in split(text) if t in c)
            if score:
                found.append((-score, doc_id is None, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("top", [1, 5, 500])
def test_ranking_is_that_of_all_scores(spark, docs, monkeypatch, top):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 900)  # several blocks of queries
    items = [(k, t) for k, t in enumerate(texts()[::6])] + [(None, "ab 1a"), (900, None), (901, "zz"), (902, "ab ab ab b")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = rank_documents(docs, asked, top).collect()
    assert {tuple(r) for r in got} == plain_ranking([(r.doc_id, r.text) for r in docs.collect()], items, top)


def test_buckets_that_cannot_win_are_skipped():
    """Small buckets and few wanted documents: bounds take effect, and the answer stays the same."""
    draw = np.random.default_rng(1)
    weight = np.append(0, draw.integers(1, 9000, 30))
    rows = [np.unique(draw.integers(1, 31, draw.integers(1, 12))) for _ in range(400)]
    impact = [draw.integers(1, 900_000, len(r)) for r in rows]
    length = np.array([math.sqrt((weight[r] * i.astype(float) ** 2).sum()) for r, i in zip(rows, impact)])
    order = np.argsort(-length, kind="stable")
    own, repeats = np.array([3, 7, 8]), np.array([1, 2, 1])
    by_weight = np.argsort(-repeats * np.sqrt(weight[own]))
    own, repeats = own[by_weight], repeats[by_weight]
    heavy = repeats * np.sqrt(weight[own])
    query = (own, repeats, heavy, np.sqrt(np.append(np.cumsum((heavy**2)[::-1])[::-1], 0)))
    best = lexical_search.Best(3)
    for a in range(0, 400, 10):
        part = order[a : a + 10]
        first = np.append(0, np.cumsum([len(rows[k]) for k in part]))
        lexical_search.search_bucket(
            part, length[part], first, np.concatenate([rows[k] for k in part]), np.concatenate([impact[k] for k in part]), weight, [query], [best]
        )
    factor = np.zeros(31, np.int64)
    factor[own] = repeats * weight[own]
    scores = sorted(((-int((factor[r] * i).sum()), k) for k, (r, i) in enumerate(zip(rows, impact))))[:3]
    assert list(zip((-best.score).tolist(), best.doc.tolist())) == scores


def test_ids_are_those_of_the_tokenizer(docs, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    given = {r.doc_id: r.text or "" for r in docs.collect()}
    got = decode_ids(encode_texts(docs, tokenizer), tokenizer).collect()
    assert len(got) == docs.count()
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == plain.encode(given[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.text) == (len(ids), given[row.doc_id])


def test_ids_that_break_a_character_decode_to_a_mark(spark, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    ids = plain.encode("五", add_special_tokens=False).ids[:-1]
    rows = spark.createDataFrame([(1, 1, bytearray(np.array(ids, "<u4").tobytes())), (2, 0, None)], "doc_id long, n_tokens long, ids binary")
    assert {r.doc_id: r.text for r in decode_ids(rows, tokenizer).collect()} == {1: plain.decode(ids, skip_special_tokens=False), 2: None}


def plain_edits(turns):
    """Cost and first edits in the alphabet, from a table of all states."""
    best = None
    for i in range(len(turns), -1, -1):
        now = [(10**9, "")] * 4
        for _ in range(5):
            for state, after in enumerate((2, 2, 3, 2)):
                ways = [(0, "")] if i == len(turns) and state in (0, 3) else []
                ways.append((2 + now[after][0], "I" + now[after][1]))
                if i < len(turns):
                    turn, cut = turns[i].lower(), turns[i].isupper()
                    ways.append((3 + best[state][0], "D" + best[state][1]))
                    if turn != "x":
                        ways.append((2 + cut + best[after][0], "R" + best[after][1]))
                        if turn in ("su", "u", "a", "u")[state]:
                            to = " sua".index(turn)
                            ways.append((cut + best[to][0], "K" + best[to][1]))
                now[state] = min(ways)
        best = now
    return best[0]


@pytest.mark.parametrize("stretch", [1, 4, 64])
def test_edits_are_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    draw = random.Random(stretch)
    for size in [0, 1, 2, *range(3, 13)] * 15:
        turns = "".join(draw.choices("suaoxSUAO", [2, 6, 6, 1, 2, 1, 2, 2, 1], k=size))
        assert cheapest_edits(turns) == plain_edits(turns)


def test_conversations_are_repaired(spark):
    turns = [  # invented chat turns
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi"),
        (2, None, "assistant", "Yes."), (2, 3, None, None), (2, 5, "tool", "42!"),
        (3, 1, "user", " \t"), (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    ]
    rows = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, place int")
    plans = plan_repairs(rows)
    # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    assert {tuple(r) for r in plans.collect()} == {
        (1, 2, 0, 1, 1, 1, 4, "KKDK"), (2, 1, 1, 0, 0, 2, 7, "RDR"), (3, 0, 1, 0, 0, 0, 3, "D"), (None, 0, 0, 0, 0, 0, 0, "KK"),
    }
    lines = {}
    for row in sorted(apply_repairs(rows, plans).collect(), key=lambda r: (r.conv_id or 0, r.place)):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
        assert row.so_far == hashlib.sha256("\n".join(lines[row.conv_id]).encode()).hexdigest()
    assert lines == {
        1: ["system:Be kind.", "user:Hello?", "assistant:Hi"], 2: ["user:Yes.", "assistant:42!"], None: ["user:A.", "assistant:B."],
    }
    assert plan_repairs(rows.limit(0)).count() == apply_repairs(rows.limit(0), plans.limit(0)).count() == 0
