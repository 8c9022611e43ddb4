"""Corpus operators against brute force on small rows, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from txnscore.llm import (contamination, documents, filters, hosts, lines, neighbours, packing, personal,
                          repeats, sharding, toxicity)

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ter", "su") for b in ("ne", "ra", "po", "vi") for c in ("n", "st", "l", "de")]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.TOKENIZER)


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text: str, edits: int, seed: int) -> str:
    words, pick = text.split(" "), random.Random(seed)
    for i in pick.sample(range(len(words)), edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base = prose(120, 1)
    out = [base, base.upper(), *(edited(base, k, k) for k in range(1, 9)), prose(60, 2), prose(60, 2) + " " + prose(90, 3),
           prose(30, 4) + "\n" + prose(90, 3) + "\nend", None, "", " \n\t ", "one", "one", "x" * 30_000, "a b"]
    return [*enumerate(out, start=10)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = [(i, t, "en", f"s{i % 3}", len(t or ""), "extra", True) for i, t in rows]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, removed string, id boolean")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r for r in documents.near_duplicates(docs, 3, 85).collect()}
    assert {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    assert documents.near_duplicates(nothing).count() == 0
    assert documents.without_near_duplicates(docs).columns == docs.columns


def test_repeated_lines_leave_later_documents(spark, docs, nothing):
    line = prose(12, 7)
    made = spark.createDataFrame([(1, f"{line}\nfirst own line here"), (2, f"another opening\n{line}x\n\n{line.upper()}"),
                                  (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in lines.deduplicate_lines(made).collect()}
    assert got[1].n_removed == 0 and got[2].text == "another opening\n" and got[2].n_removed == 2
    assert got[3].text is None and got[4].text == ""
    assert lines.deduplicate_lines(docs).select(docs.columns).count() == docs.count()
    assert lines.deduplicate_lines(nothing).count() == 0


def test_line_removal_tells_texts_with_one_id_apart_and_keeps_columns(spark):
    line = prose(12, 8)
    made = spark.createDataFrame([(1, line, 77), (2, f"{line}\nown line of the long text\n{line}", 77), (2, "short", 77)],
                                 "doc_id long, text string, n_lines int")
    got = lines.deduplicate_lines(made)
    assert got.columns == ["doc_id", "text", "n_lines", "n_lines_", "n_removed"]
    assert sorted(map(tuple, got.collect())) == [(1, line, 77, 1, 0), (2, "own line of the long text", 77, 3, 2), (2, "short", 77, 1, 0)]


def test_only_keys_that_repeat_over_all_tasks_are_found(spark):
    keys = [5, 6, 7, 1 << 40, -3, 5, 1 << 33, 1 << 40, -3, -3, 1 << 32]
    frame = spark.createDataFrame([(k,) for k in keys], "key long").repartition(4)
    got = filters.repeated_keys(frame, lambda batches: (b.column(0).to_numpy() for b in batches))
    assert sorted(r.key for r in got.collect()) == [0, 5, (1 << 32) - 3]
    assert filters.repeated_keys(frame.limit(0), lambda batches: (b.column(0).to_numpy() for b in batches)).count() == 0


def test_short_lines_changed_in_the_middle_match_all_pairs(spark):
    made, pick = [], random.Random(21)
    for i in range(60):
        line = prose(20, 100 + i)[:pick.randint(45, 78)].strip()
        at = len(line) // 2
        made += [line, line[:at] + "#" + line[at + 1:], line[:at - 8] + "#" + line[at - 7:at + 8] + "é" + line[at + 9:]]
    sets = [{x[i:i + 5] for i in range(len(x) - 4)} for x in made]
    root = [*range(len(made))]
    for a in range(len(made)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    expected = {i for i, r in enumerate(root) if r != i}
    assert len(expected) > 40
    frame = spark.createDataFrame([*enumerate(made)], "doc_id long, text string")
    assert {r.doc_id for r in lines.duplicate_lines(frame).collect()} == expected


def test_repeated_passages_match_all_windows(docs, rows, nothing):
    first, expected = {}, {}
    for i, text in rows:
        words = (text or "").split()
        covered = [False] * len(words)
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at:at + 50]), i) < i:
                covered[at:at + 50] = [True] * 50
        expected[i] = (len(words), sum(covered), " ".join(w for w, c in zip(words, covered, strict=True) if not c))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs).collect()} == expected
    assert sum(e[1] for e in expected.values()) > 50
    assert repeats.remove_repeats(nothing).count() == 0


def test_benchmark_items_are_found_with_small_changes(spark, docs, nothing):
    item = prose(40, 11)
    bench = spark.createDataFrame([(1, item), (2, prose(40, 12)), (3, "too short"), (4, None), (1, item)], "item_id long, text string")
    made = spark.createDataFrame([(1, f"{prose(30, 13)} {item.upper().replace(' ', ', ')}. {prose(30, 14)}"), (2, prose(90, 15)),
                                  (3, None), (4, item.rsplit(" ", 1)[0])], "doc_id long, text string")
    found = contamination.contaminated(made, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (4, 1)}
    assert {r.start_word for r in found} == {0, 30}
    assert {r.doc_id for r in contamination.without_contaminated(made, bench).collect()} == {2, 3}
    assert contamination.without_contaminated(docs, bench).count() == docs.count()
    assert contamination.contaminated(nothing, bench).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    bench = spark.createDataFrame([(1, "Velka?"), (2, "red stone gate"), (3, "a b c d e f"), (4, " ")], "item_id long, text string")
    made = spark.createDataFrame([(1, "the red, stone gate of velka"), (2, "a b c d e f red stone"), (3, "gate")], "doc_id long, text string")
    found = contamination.contaminated(made, bench).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(1, 1, 5), (1, 2, 1), (2, 3, 0)}


def test_toxicity_on_unseen_documents(spark, nothing):
    bad = ["grumblot", "snarkwort", "vexhound"]  # invented insults
    table = []
    for i in range(900):
        toxic = int(i % 3 == 0)
        words = prose(40, i).split()
        if toxic:
            for k in (5, 25):
                words[k] = random.Random(i + k).choice(bad) + random.Random(i).choice(["", "s", "ed"])
        table.append((i, " ".join(words), toxic))
    frame = spark.createDataFrame([*table, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    got = toxicity.toxicity_scores(frame.drop("toxic"), frame.drop("text")).toPandas().set_index("doc_id")
    unseen = [(i, t) for i, _, t in table if got.held_out[i]]
    assert len(unseen) > 200
    assert np.mean([got.predicted[i] == t for i, t in unseen]) > 0.95
    assert got.score.between(0, 1).all() and got.predicted[900] == got.predicted[901] == 0
    assert toxicity.toxicity_scores(nothing, frame.drop("text")).count() == 0


def test_shards_differ_by_one_row_and_the_curve_is_whole(docs, nothing):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    order = np.argsort(place := sharding.hilbert_index([*grid], 3))
    assert sorted(place) == [*range(512)]
    assert (abs(np.diff(grid[:, order], axis=1)).sum(axis=0) == 1).all()
    got = sharding.shard_documents(docs.union(docs), 7).toPandas()
    sizes = got.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(got) == 2 * docs.count()
    assert all(sorted(g.slot) == [*range(len(g))] for _, g in got.groupby("shard"))
    assert sharding.shard_documents(nothing, 7).count() == 0


def test_text_dimensions_count_by_their_whole_value(spark):
    rows = [(i, f"https://www.example.com/{i % 16:02d}") for i in range(800)] + [(800, None)]
    frame = spark.createDataFrame(rows, "id long, site string")
    cuts = sharding._text_cuts(frame, "site", [i / 16 for i in range(1, 16)])
    assert sorted(cuts) == [f"https://www.example.com/{i:02d}" for i in range(1, 16)]
    got = sharding.hilbert_shards(frame, ["site"], ["id"], 16).toPandas()
    assert got.groupby("shard").site.nunique().max() <= 3 and len(got) == 801


def test_words_are_encoded_once_whatever_marks_follow():
    with open(TOKENIZER, encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    plain = words.encoder
    parts = ["a", "Bc", "é", "É", "İ", "e\u0301", "1", "²", "<|endoftext|>", "<|", "|>", ">", "'s", "'", "—", "!", "#", ",", ".", " ", "\n"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(5000)]
    got = words.encode([t.encode() for t in texts])
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    words.encode([b"bridge stone!! old###"])
    words.encoder = words.encode_word = None  # nothing is left to encode
    assert words.encode([b"bridge!! stone### Bridge"]) == [b"".join(words.known[w] for w in (b"bridge", b"!!", b"stone", b"###", b"bridge"))]


def test_packing_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(TOKENIZER)
    placed = packing.pack(packing.token_pieces(docs, TOKENIZER, with_ids=True)).toPandas()
    for i, text in rows:
        parts = placed[placed.doc_id == i].sort_values("piece")
        ids = np.frombuffer(b"".join(parts.ids), dtype="<u4").tolist()
        assert ids == [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
    for _, group in placed.sort_values("offset").groupby("sequence_id"):
        assert (group.length.cumsum() - group.length == group.offset).all() and group.length.sum() <= packing.CAPACITY
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0


def test_crossover_keeps_every_item_once():
    chance = np.random.default_rng(3)
    lengths = chance.integers(1, 2048, 400)
    best = packing.evolve(lengths, [], chance)
    fill = np.bincount(best, lengths)
    assert best.min() == 0 and (fill > 0).all() and fill.max() <= packing.CAPACITY
    assert len(fill) <= 1.05 * lengths.sum() / packing.CAPACITY + 1


def test_neighbours_recall_and_odd_vectors(spark):
    chance = np.random.default_rng(5)
    vectors = chance.normal(size=(1500, 16)).astype("float32")
    vectors[200:260] = vectors[0]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [1.0]), (2200, [None] * 16)]
    frame = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame, 50).toPandas()
    assert len(got) == 150 and set(got.query_id) == set(range(0, 1500, 50))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q, group in got.groupby("query_id"):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -near))[:5]) & set(group.vec_id))
        assert np.allclose(group.sort_values("rank").score, unit[group.sort_values("rank").vec_id] @ unit[q])
    assert hits >= 0.9 * 150
    assert got[got.query_id == 0].sort_values("rank").vec_id.tolist() == [200, 201, 202, 203, 204]
    assert neighbours.nearest_neighbours(frame.where("false"), 50).count() == 0


def test_personal_data_matches_plain_patterns(spark, nothing):
    text = "é😀 a@b.c_d@e.fr 1.2.3.4.5.6.7.8 300.1.1.1 +1 (456) 555-2186, 4111-1111 1111 1111."
    made = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1 " * 20_000)], "doc_id long, text string")
    got = {r.doc_id: r.base for r in personal.personal_data(made).select("doc_id", personal.as_text("base").alias("base")).collect()}
    kinds = {"email": r"[\w.%+-]+@[\w-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+1 [0-9 ()-]+[0-9]", "card": r"4111[0-9 -]+[0-9]"}
    for kind, pattern in kinds.items():
        start, end = re.search(pattern, text).span()
        assert f"{kind}:{start}:" in got[1], (kind, start, end, got[1])
    assert got[1].count("ip:") == 2 and got[2] == got[3] == got[4] == ""
    assert "[card]" in personal.redact(made).where("doc_id = 1").first().text
    assert personal.personal_data(nothing).count() == 0


def test_contexts_reveal_unseen_identifiers(spark):
    table = [(i, f"note {prose(3, i)} account 10.0.{i // 250}.{i % 250} then") for i in range(300)]
    found = personal.personal_data(spark.createDataFrame([*table, (999, "account 77120045X and plain 5551234")], "doc_id long, text string"))
    assert [tuple(s) for s in found.where("doc_id = 999").first().spans] == [(8, personal.KINDS.index("id"), 17)]


def test_words_before_emails_and_phones_reveal_identifiers(spark):
    # addresses, numbers and identifiers are made up for the test
    table = [*((i, f"{prose(3, i)} e-mail: ann.{i}@mail.example.com then") for i in range(40)),
             *((i, f"{prose(3, i)} tel: +1 (521) 555-01{i} then") for i in range(40, 80))]
    text = "e-mail: AB123456 or tel: x-77-120.45, not plain AB123457"
    found = personal.personal_data(spark.createDataFrame([*table, (999, text)], "doc_id long, text string"))
    spans = found.where("doc_id = 999").first().spans
    assert [text[s.start:s.end] for s in spans] == ["AB123456", "x-77-120.45"]


def test_long_words_of_ordinary_text_are_counted(spark):
    # addresses and identifiers are made up for the test
    word = "x" * 80
    table = [*((i, f"{word} 10.0.0.{i}") for i in range(20)), (998, f"{word} plain " * 30), (999, f"{word} AB123456")]
    found = personal.personal_data(spark.createDataFrame(table, "doc_id long, text string"))
    assert found.where("doc_id = 999").first().spans == []


def test_trust_in_contexts_does_not_grow_with_the_table(spark):
    # addresses and identifiers are made up for the test
    text = "account AB123456 with AB123457 half: AB123458"
    for n in (12, 240):
        table = [(i, f"account 10.0.{i // 200}.{i % 200} with 10.1.{i // 200}.{i % 200} and with care, with words "
                     f"half: {'10.2.0.' + str(i % 250) if i % 5 < 3 else f'CD{i}5555'}") for i in range(n)]
        found = personal.personal_data(spark.createDataFrame([*table, (999, text)], "doc_id long, text string"))
        assert [text[s.start:s.end] for s in found.where("doc_id = 999").first().spans] == ["AB123456"], n


def test_url_rules_and_spread(spark):
    rules = [hosts.Rule("allow", "good.org"), hosts.Rule("block", "bad.net"), hosts.Rule("allow", "bad.net", "/ok/")]
    link = '<a href="https://www.BAD.net/x">x</a>'
    made = spark.createDataFrame(
        [(1, "http://A.good.org/p?q", None), (2, "https://bad.net/ok/1", ""), (3, "https://x.bad.net/no#f", ""), (4, None, None),
         (5, "mailto:a", ""), (6, "http://notbad.net/", ""), *((10 + i, f"http://www.bad.net/{i}", "") for i in range(40)),
         (7, "http://friend.io/", link)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_pages(made, rules).collect()}
    assert got[1] == ("a.good.org", "/p", "good.org/", "allow")
    assert got[2] == ("bad.net", "/ok/1", "bad.net/ok/", "allow") and got[3][2:] == ("bad.net/", "block")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[6][3] == "allow" and got[7][3] == "block"


