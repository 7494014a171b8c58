"""Components, near-duplicate documents, lines and vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from memberflow.llm import embeddings, line_dedup, simhash, tiles
from memberflow.llm.components import connected_components


def components(nodes, linked) -> dict:
    """The smallest node that links reach, for every node."""
    nodes = sorted(nodes)
    found = {}
    for start in nodes:
        if start not in found:
            waiting = [start]
            while waiting:
                node = waiting.pop()
                if node not in found:
                    found[node] = start
                    waiting += [other for other in nodes if other not in found and linked(node, other)]
    return found


def test_connected_components_of_chains_stars_and_rings(spark):
    chain = [(n, n + 1) for n in range(100, 160)]
    star = [(500, n) for n in range(501, 560)] + [(501, 500), (700, 700)]
    ring = [(n, (n + 1) % 30) for n in range(30)]
    links = chain + star + ring
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(500, 560), 500), **dict.fromkeys(range(30), 0)}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in range(max(len(words) - 2, 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def documents() -> list[tuple[int, str | None]]:
    """Made-up documents: originals, exact copies, copies with changed words, and odd texts."""
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdefgh", k=4)) for _ in range(300)]
    texts: list[str | None] = [None, "", "  ", "one", "one two", "ONE TWO", "É é", "one two three"]
    for _ in range(12):
        original = chance.choices(words, k=400)
        texts += [" ".join(original)] * 2
        for changes in (1, 1, 2, 4, 8):
            copy = list(original)
            for place in chance.sample(range(400), changes):
                copy[place] = chance.choice(words)
            texts.append("\n".join(copy))
    return list(enumerate(texts))


def test_simhash_groups_equal_brute_force(spark, documents):
    prints = {n: plain_fingerprint(text) for n, text in documents}
    expected = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    rows = simhash.simhash_groups(docs).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in rows} == {n: (f"{prints[n]:016x}", expected[n]) for n in prints}
    assert len(set(expected.values())) < len(expected) - 20
    kept = {row.doc_id for row in simhash.drop_near_duplicates(docs).collect()}
    assert kept == set(expected.values())
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1024, 32])
def test_links_of_a_large_bucket_do_not_grow_with_its_square(spark, monkeypatch, block):
    """Fingerprints near each other, whose buckets all begin with one that is far from them."""
    base, low = 0x7FFFFFFFFFFFFFFF, range(16)
    near = sorted({base ^ (1 << a | 1 << b) for a in low for b in low} | {base})
    first = [x & 0x7FFF00000000FFFF for x in near] + [0x7FFFFFFF00000000, 0x0000FFFFFFFF0000 - (1 << 63)]
    prints = dict(enumerate(near + first))
    counts = []

    def counted(links):
        counts.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(tiles, "BLOCK", block)
    monkeypatch.setattr(simhash, "connected_components", counted)
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle_words: text.cast("long"))
    docs = spark.createDataFrame([(n, str(x)) for n, x in prints.items()], "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in simhash.simhash_groups(docs).collect()}
    assert found == components(prints, lambda a, b: ((prints[a] ^ prints[b]) % (1 << 64)).bit_count() <= 3)
    blocks = -(-len(prints) // block)
    assert len(near) < counts[0] < 64 * len(prints) * blocks


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_every_pair_within_the_distance_shares_a_bucket(spark, distance):
    chance = random.Random(distance)
    rows = []
    for n in range(300):
        value = chance.getrandbits(64)
        other = value
        for bit in chance.sample(range(64), chance.randint(0, distance)):
            other ^= 1 << bit
        rows.append((n, *(x - (1 << 64) if x >> 63 else x for x in (value, other))))
    pairs = spark.createDataFrame(rows, "n int, a long, b long")
    found = pairs.select(simhash._buckets(pairs.a, distance).alias("a"), simhash._buckets(pairs.b, distance).alias("b"))
    assert found.where("not arrays_overlap(a, b)").count() == 0


def test_one_of_each_group_of_similar_lines_stays(spark):
    chance = random.Random(3)
    sentence = lambda: " ".join("".join(chance.choices("abcdefghijklmnop", k=6)) for _ in range(30))
    lines = [sentence() for _ in range(40)]
    # The same line with one word changed, and with half of it changed.
    near, far = lines[0].replace(lines[0].split()[4], "xxxxxx"), lines[1][:100] + sentence()[100:]
    texts = ["\n".join(lines[:10]), f"{near}\n\n{far}\nshort", "\n".join(lines[:10]), "short\n  \nshort", None, "", "\n".join(lines[10:]), f"a\n{lines[12]}\nb"]
    rows = [(n, text, "en", 0) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    found = line_dedup.repeated_lines_removed(docs)
    assert found.columns == docs.columns
    kept = {row.doc_id: row.text for row in found.collect()}
    assert kept == {0: texts[0], 1: f"\n{far}\nshort", 2: "", 3: "  ", 4: None, 5: "", 6: texts[6], 7: "a\nb"}
    assert {row.doc_id: row.n_chars for row in found.collect()} == {n: None if x is None else len(x) for n, x in kept.items()}
    assert line_dedup.repeated_lines_removed(docs.limit(0)).count() == 0


def test_a_line_of_60_characters_with_one_changed_is_a_near_copy(spark):
    chance = random.Random(7)
    lines = ["".join(chance.choices("abcdefghijklmnopqrstuvwxyz ", k=60)) for _ in range(50)]
    copies = [f"{line[:30]}#{line[31:]}" for line in lines]
    docs = spark.createDataFrame([(0, "\n".join(lines)), (1, "\n".join(copies))], "doc_id long, text string")
    assert {row.doc_id: row.text for row in line_dedup.repeated_lines_removed(docs).collect()} == {0: "\n".join(lines), 1: ""}


def test_lines_compared_together_have_the_similarity_of_their_shingle_sets():
    chance = random.Random(3)
    # Made-up lines of few, of many and of rare characters; some are shorter than a shingle.
    for alphabet in ("a", "abc \0", "".join(map(chr, range(32, 1200))), "".join(map(chr, range(0x4E00, 0x9000))), "ab\u00e9\u6f22\U0001f600\ud800"):
        lines = ["".join(chance.choices(alphabet, k=chance.choice((1, 4, 5, 30, 300)))) for _ in range(150)]
        lines += [line[: len(line) // 2] + chance.choice(alphabet) + line[len(line) // 2 :] for line in lines]
        sets = [{line[n : n + 5] for n in range(len(line) - 4)} for line in (line.ljust(5, "\0") for line in lines)]
        a, b = np.triu_indices(len(lines), 1)
        expected = np.array([len(sets[x] & sets[y]) / len(sets[x] | sets[y]) for x, y in zip(a, b)])
        assert (line_dedup.similarities(lines, a, b) == expected).all()
        near = expected >= 0.8
        assert np.array_equal(line_dedup.similar_pairs(lines, 0.8), (a[near], b[near]))


def test_bands_find_similar_lines_of_every_length():
    chance = random.Random(1)
    found = tried = 0
    for _ in range(1500):
        line = "".join(chance.choices("abcdefghijklmnopqrstuvwxyz ", k=chance.randint(40, 600)))
        place = chance.randrange(len(line))
        other = line[:place] + "#" * chance.randint(1, 6) + line[place:]
        if line_dedup.similarity_of(line, other) >= 0.8:
            first, second = line_dedup.signatures([line, "between", other])[[0, 2]]
            tried += 1
            found += bool((first == second)[:-1].any())
            assert np.bitwise_count(np.uint64(first[-1].view(np.uint64) ^ second[-1].view(np.uint64))) <= line_dedup.APART
    assert tried > 500 and found / tried > 0.99


def test_sketches_tell_unrelated_lines_apart():
    chance = random.Random(2)
    lines = ["".join(chance.choices("abcdefghijklmnopqrstuvwxyz ", k=chance.randint(40, 600))) for _ in range(400)]
    sketches = line_dedup.signatures(lines)[:, -1].view(np.uint64)
    apart = np.bitwise_count(sketches[::2] ^ sketches[1::2])
    assert (apart > line_dedup.APART).mean() > 0.85


@pytest.mark.parametrize("block", [1024, 8])
def test_line_components_equal_brute_force(spark, monkeypatch, block):
    """Copies of copies: many lines are similar to some of their group only."""
    monkeypatch.setattr(tiles, "BLOCK", block)
    chance = random.Random(11)
    lines = []
    for _ in range(4):
        line = "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=300))
        for _ in range(25):
            place = chance.randrange(280)
            lines.append(line := line[:place] + "".join(chance.choices("ABCDEFG", k=14)) + line[place + 14 :])
    chance.shuffle(lines)
    expected = components(range(len(lines)), lambda a, b: line_dedup.similarity_of(lines[a], lines[b]) >= 0.8)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {row.doc_id for row in line_dedup.repeated_lines_removed(docs).where("text != ''").collect()}
    assert kept == set(expected.values())


def test_tasks_stay_small_however_large_a_bucket_is(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK", 16)
    for size in (100, 1600):
        members = spark.range(size).select((F.col("id") % 2 * F.col("id")).alias("bucket"), F.col("id").alias("node"))
        task = tiles.task_of_tile(members, ["bucket"], 1000)
        rows = [row["count"] for row in tiles.tiles(members, ["bucket"]).groupBy(task.alias("task")).count().collect()]
        assert sum(rows) >= size and max(rows) < 2000


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    random_vectors = np.random.default_rng(2)
    rows: list = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    base = random_vectors.normal(size=(60, 16))
    rows += base.tolist() + (base[:30] * 3).tolist() + base[:5].tolist()
    rows += (base[:40] + random_vectors.normal(size=(40, 16)) * 0.15).tolist() + (base[0] + random_vectors.normal(size=(150, 16)) * 0.1).tolist()
    table = spark.createDataFrame([(n, x, 0) for n, x in enumerate(rows)], "vec_id long, embedding array<float>, n_links int")

    vectors = {n: np.array(np.float32(x), np.float64) for n, x in enumerate(rows) if n > 5}
    unit = {n: x / np.linalg.norm(x) for n, x in vectors.items()}
    linked = lambda a, b: a != b and a in unit and b in unit and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95
    links = {a: sum(linked(a, b) for b in range(len(rows))) for a in range(len(rows))}
    groups = components(range(len(rows)), linked)
    for block in (tiles.BLOCK, 32):
        monkeypatch.setattr(tiles, "BLOCK", block)
        found = {row.vec_id: (row.n_links, row.component_id, row.kept) for row in embeddings.similar_vectors(table).collect()}
        assert found == {n: (links[n], groups[n], groups[n] == n) for n in links}
    assert embeddings.similar_vectors(table.limit(0)).count() == 0


def test_codes_in_many_buckets_find_nearly_all_links(spark, monkeypatch):
    random_vectors = np.random.default_rng(4)
    base = random_vectors.normal(size=(500, 64))
    # Copies with cosines around the threshold, most of them just above it.
    near = base + random_vectors.normal(size=base.shape) * random_vectors.uniform(0.25, 0.33, size=(500, 1))
    rows = np.float32(np.concatenate([base, near]))
    monkeypatch.setattr(embeddings, "BUCKET", 8)
    table = spark.createDataFrame([(n, x.tolist()) for n, x in enumerate(rows)], "vec_id long, embedding array<float>")
    found = {row.vec_id: row.n_links for row in embeddings.similar_vectors(table).collect()}
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert all(found[n] <= links for n, links in enumerate(expected))
    assert expected.sum() > 300 and sum(found.values()) >= 0.995 * expected.sum()
