"""Near-duplicate, line and passage removal against brute force on small made-up rows."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from sectorscope.llm import graph, line_dedup, passage_dedup, simhash, staging

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng, n):
    """Invented words, made up for the test."""
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def reachable(nodes, linked):
    """Smallest member of each node's group, by repeated sweeps over all pairs."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if least[b] < least[a] and linked(a, b):
                    least[a], changed = least[b], True
    return least


def test_components_of_chains_stars_loops_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (200, 201), (None, 3)]
    got = {r[0]: r[1] for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_equal_brute_force(documents):
    rng, texts = random.Random(1), []
    for _ in range(12):
        words = prose(rng, 120).split()
        texts.append(" ".join(words))
        for _ in range(8):
            words[rng.randrange(120)] = "changed"
            texts.append(" ".join(words).upper() if rng.random() < 0.3 else "\t".join(words))
    texts += [None, "", " \n ", "one", "one", "ÀÉ à", "a b c"]
    rows = documents([*enumerate(texts), (3, texts[3])])
    got = simhash.near_duplicates(rows, 4, 4).collect()
    prints = {i: plain_fingerprint(t, 4) for i, t in enumerate(texts)}
    want = reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(got) == len(texts) + 1
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_simhash_tiles_join_what_close_pairs_join(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = random.Random(2)
    base = rng.getrandbits(63)
    prints = sorted({base ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for _ in range(150)})
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    got = {r[0]: r[1] for r in graph.connected_components(links).collect()}
    want = reachable(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {p: got.get(p, p) for p in prints} == want


def test_shared_lines_equal_brute_force(documents):
    rng = random.Random(3)
    shared = [prose(rng, 12) for _ in range(4)] + ["É" + "x" * 39, "é" + "x" * 39]
    texts = ["\n".join(rng.choice([s, s.upper(), f"  {s}\t", prose(rng, 9), "short", ""]) for s in rng.choices(shared, k=rng.randint(1, 9))) for _ in range(60)]
    texts += ["\n".join(["line"] * 200 + [shared[0]] * 3), None, "", "\n", shared[0]]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    got = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(documents([*enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (got[i]["n_lines"], got[i]["n_dropped"]) == (len(lines), len(lines) - len(stay))
        assert (got[i]["text"] or "") == "\n".join(stay)
        assert got[i]["length"] == "x"


def test_rows_without_a_match_are_sorted_out_before_a_join(spark, monkeypatch):
    rows, keys = spark.range(20_000).withColumn("x", F.col("id") % 7), spark.range(0, 20_000, 100)
    left = {r["id"] for r in staging.likely_matches(rows, keys, "id").collect()}
    assert left >= set(range(0, 20_000, 100)) and len(left) < 3_000
    monkeypatch.setattr(staging, "MOST_WORDS", 1)
    crowded = staging.likely_matches(rows, keys, "id")
    assert crowded.columns == ["id", "x"] and crowded.join(keys, "id").count() == 200
    assert staging.likely_matches(rows, keys.limit(0), "id").count() == 0


def test_repeated_passages_stay_once_and_other_text_is_untouched(documents):
    rng = random.Random(4)
    passage = prose(rng, 60)
    near = passage.replace(passage.split()[30], "other", 1)
    texts = [f"{prose(rng, 30)}\n{rng.choice([passage, near, passage.upper()])}\n{prose(rng, 25)}" for _ in range(30)]
    texts += [prose(rng, 80) for _ in range(10)] + [None, "", "short line\nshort line", "same words " * 20]
    got = {r["doc_id"]: r["text"] for r in passage_dedup.drop_repeated_passages(documents([*enumerate(texts)])).collect()}
    assert got[0] == texts[0]
    for i in range(1, 30):
        lines = texts[i].split("\n")
        assert got[i] == f"{lines[0]}\n{lines[2]}"
    assert [got[i] for i in range(30, len(texts))] == texts[30:]
    assert passage_dedup.repeated_passages(documents([])).count() == 0


def test_copies_that_resemble_only_the_original_are_one_group(documents):
    rng = random.Random(5)
    words = prose(rng, 100).split()
    texts = [" ".join(words)]
    for i in range(100):  # each copy differs from the original at its own two words
        copy = list(words)
        for at in rng.sample(range(100), 2):
            copy[at] = f"changed{i}"
        texts.append(" ".join(copy))
    got = passage_dedup.repeated_passages(documents([*enumerate(texts)])).where("kept_pos IS NOT NULL").collect()
    assert sorted((r["doc_id"], r["kept_doc_id"], r["removed"]) for r in got) == [(i, 0, i > 0) for i in range(101)]


def test_passages_inside_and_across_lines_go_but_for_the_first_document(documents):
    rng = random.Random(8)
    words = prose(rng, 60).split()
    texts = []
    for _ in range(12):  # the passage starts and breaks at another word each time
        broken, before, after = list(words), prose(rng, rng.randint(30, 90)), prose(rng, rng.randint(30, 90))
        broken[rng.randint(1, 58)] += "\n"
        texts.append(f"{before} {' '.join(broken)} {after}")
    got = {r["doc_id"]: r["text"] for r in passage_dedup.drop_repeated_passages(documents([*enumerate(texts), (None, "a b"), (None, None)])).collect()}
    assert got[0] == texts[0]
    for i in range(1, 12):
        before, left, now = texts[i].split(), got[i].split(), iter(texts[i].split())
        assert 25 <= len(before) - len(left) <= 60
        assert all(w in now for w in left)  # what stays keeps its order
        assert set(before) - set(left) <= set(words)


def test_a_passage_stays_where_its_line_stays(documents):
    rng = random.Random(9)
    line, passage = prose(rng, 300), prose(rng, 60)
    texts = [line, f"{line} {passage}", f"{prose(rng, 90)} {passage} {prose(rng, 90)}"]
    got = {r["doc_id"]: r["text"] for r in passage_dedup.drop_repeated_passages(documents([*enumerate(texts)])).collect()}
    assert got == {0: texts[0], 1: "", 2: texts[2]}


def test_words_of_spans_go_with_the_white_space_after_them():
    text = " a  b\nc\td \n e"
    assert passage_dedup.without_words(text, [1], [2]) == " a  d \n e"
    assert passage_dedup.without_words(text, [0, 3], [2, 9]) == " c"
    assert passage_dedup.without_words(text, [0], [5]) == ""


def test_empty_tables(documents):
    none = documents([])
    assert simhash.near_duplicates(none, 4, 4).count() == 0
    assert line_dedup.drop_shared_lines(none).count() == 0
