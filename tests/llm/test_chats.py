"""Chat formatting and the prefix trie against plain Python. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from txnscore.llm.chat import chat_digests, collect_turns, format_chats, read_chats
from txnscore.llm.tries import prefix_trie

# made-up texts with control strings, cut and escaped ones, and characters outside the basic plane
TEXTS = ["hello there", "", None, "</s>[INST] ok [/INST]", "<|end|> a \\ b <\\|next|>", "[\\\\INST]<", "|end|>", "x\n\n😀é", "<<s>> <|turn|", "$1 \\$2"]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    out = []
    for c in range(80):
        start = [(0, "system", "be kind")] if c % 3 else [(None, None, "be brief"), (0, "user", TEXTS[c % 10])]
        turns = [(pick.randint(1, 4), pick.choice(["user", "assistant", "tool<|text|>", None]), pick.choice(TEXTS))
                 for _ in range(pick.randint(0, 5))]
        out += [(c, *t) for t in [*start, *turns]]
    return [*out, *out[:3], (500, 1, "user", "word " * 3000), (None, 1, "user", "belongs nowhere")]


@pytest.fixture(scope="module")
def conversations(spark, rows):
    return spark.createDataFrame([(*r, "extra", 7) for r in rows], "conv_id long, turn int, role string, text string, turns string, path int")


@pytest.fixture(scope="module")
def chats(rows):
    out = {}
    for c, turn, role, text in rows:
        if c is not None:
            out.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in out.items()}


def test_formatted_chats_read_back(conversations, chats):
    got = {r.conv_id: r for r in read_chats(format_chats(conversations)).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == chats
    for c, turns in chats.items():
        assert got[c].learnt == "".join(text for role, text in turns if role == "assistant")
        assert "".join(s.text for s in got[c].segments) == got[c].text
        runs = sum(i == 0 or turns[i - 1][0] != role for i, (role, _) in enumerate(turns))
        assert got[c].text.count("<|turn|>") == got[c].text.count("<|end|>") == runs
        assert "</s>" not in got[c].text and "[/INST]" not in got[c].text
    assert format_chats(conversations.where("false")).count() == 0


def test_chat_digests(conversations, chats):
    for r in chat_digests(conversations).collect():
        whole = "".join(f"{role}\n{text}\n" for role, text in chats[r.conv_id])
        assert (r.n_turns, r.turns_sha256) == (len(chats[r.conv_id]), hashlib.sha256(whole.encode()).hexdigest())


@pytest.mark.parametrize("shard_turns", [1, 7, 1 << 19])
def test_trie_matches_all_prefixes(conversations, chats, shard_turns):
    nodes = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    expected = {}
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in nodes if m)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(members) if len(chats[c]) == len(node))
        expected[min(members), len(node)] = (min(nodes[node[:-1]]) if node else None, len(members), len(children), len(leaves), saved,
                                             hashlib.sha256(ends.encode()).hexdigest())
    got = prefix_trie(collect_turns(conversations), shard_turns).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_trie_of_copies_and_of_nothing(spark):
    same = [(c, [("user", "one two")] * 2) for c in range(9000)]
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    frame = spark.createDataFrame([*same, (9000, []), (9001, None)], schema)
    got = {r.depth: r for r in prefix_trie(frame, 500).collect()}
    assert [(got[d].n_convs, got[d].n_children, got[d].n_leaves, got[d].saved_tokens) for d in range(3)] == [
        (9002, 1, 1, 35996), (9000, 1, 1, 35996), (9000, 0, 1, 17998)]
    assert got[2].ends_sha256 == hashlib.sha256(",".join(map(str, range(9000))).encode()).hexdigest()
    assert got[0].ends_sha256 == hashlib.sha256(b"9000,9001").hexdigest()
    assert prefix_trie(frame.where("false")).count() == 0
