"""Piece encoding, token alignment and spelling variants against plain versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fairday.llm import alignment, pieces, spelling

SCHEMA = "doc_id long, text string, a string, row string, ids string, n string, word string"
ALPHABET = "ab e  the in ▁\n\t.,=-é中😀\0ﬁ½Ǻ"


def make_docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z", "n", "w") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.model_path(None))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    odd = [None, "", " ", "a", "  two  spaces ", "▁mark", "é中文😀", "=" * 3001, "<|endoftext|> <s>", "nul\0nul", "\r\n\r\n x"]
    made = ["".join(r.choices(ALPHABET, k=r.randint(1, 200))) for _ in range(60)]
    prose = [" ".join(r.choices(["the", "Colour", "travelling", "don't", "x1,", "and\n"], k=300)) for _ in range(5)]
    return [*enumerate([*odd, *made, *prose]), (100, prose[0]), (100, prose[0]), (None, "no id")]


def test_pieces_equal_the_library(spark, library, texts):
    encoded = pieces.encode_texts(make_docs(spark, texts))
    got = encoded.withColumn("text", pieces.decode_texts(F.col("ids"))).withColumn(
        "digest", pieces.packed_digest(F.col("ids"))).collect()
    want = Counter()
    for i, text in texts:
        ids = [library.bos_id(), *library.encode(text or ""), library.eos_id()]
        want[i, tuple(ids), library.decode(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()] += 1
    assert Counter((r["doc_id"], tuple(r["ids"]), r["text"], r["digest"]) for r in got) == want
    assert pieces.encode_texts(make_docs(spark, texts).limit(0)).count() == 0


def test_piece_spans_cover_the_source(texts):
    model = pieces.load_model(pieces.model_path(None))
    for _, text in texts:
        source = (text or "").encode()
        ids, starts, ends = model.encode_spans(text or "")
        assert starts[0] == 0 and ends[-1] == len(source) and (starts[1:] == ends[:-1]).all()
        for i, a, b in zip(ids[2:], starts[2:], ends[2:]):
            assert source[a:b].replace("▁".encode(), b" ") == model.bytes[i]


def test_any_ids_decode_like_the_library(library):
    r, model = random.Random(2), pieces.load_model(pieces.model_path(None))
    for _ in range(3000):
        ids = [r.choice([0, 1, 2, r.randrange(3, 259), r.randrange(32000)]) for _ in range(r.randint(0, 9))]
        assert model.decode(ids) == library.decode(ids), ids


@pytest.mark.parametrize("trim", [True, False])
def test_character_map_equals_the_library(trim):
    """With the library's own map for compatible characters; the tables' model has none."""
    from sentencepiece import sentencepiece_model_pb2
    known = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True,
                                                  remove_extra_whitespaces=trim, escape_whitespaces=True)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(known.serialized_model_proto())
    own = pieces.Normaliser(model.normalizer_spec.precompiled_charsmap, True, trim)
    r = random.Random(4)
    for _ in range(3000):
        text = "".join(r.choices(ALPHABET + "①각ｱﾞ​　 ", k=r.randint(0, 15)))
        want, places = known.normalize(text, with_offsets=True)
        got, origin = own(text)
        assert got == want
        starts = np.cumsum([0, *(len(c.encode()) for c in got)])
        assert [len(text.encode()[:origin[s]].decode()) for s in starts] == list(places) or not got


def test_alignment_matches_a_plain_version(spark, library, texts):
    from tokenizers import Tokenizer
    one = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    byte_of = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)],
                                    map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    byte_of |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in byte_of.values())}
    piece = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()

    def groups_of(text):
        a = [(i, bytes(byte_of[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, piece(library.id_to_piece(i))) for i in library.encode(text)]
        if not text or {b"".join(x for _, x in side) for side in (a, b)} != {(" " + text).encode()}:
            return []
        ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
        groups, at = [], [0, 0]
        for cut in sorted(ends[0] & ends[1]):
            group = []
            for k, side in enumerate((a, b)):
                ids = []
                while at[k] < cut:
                    token, data = side.pop(0)
                    ids.append(token)
                    at[k] += len(data)
                group.append(ids)
            groups.append(group)
        return groups

    groups = [groups_of(t or "") for _, t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    count = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    want = Counter()
    for (i, _), g, found in zip(texts, groups, links):
        shown = ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g)
        want[i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), found.total(),
             sum(n for p, n in found.items() if count[p] == highest[p[0]]), sum(n * count[p] for p, n in found.items()),
             hashlib.sha256(shown.encode()).hexdigest() if g else ""] += 1
    docs = make_docs(spark, texts)
    got = alignment.link_support(docs, alignment.group_digests).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "described")
    assert Counter(map(tuple, got.collect())) == want
    assert alignment.link_support(docs.limit(0)).count() == 0
    aligned = {r["doc_id"]: (r["a"], r["b"], r["a_sizes"], r["b_sizes"]) for r in alignment.align_texts(docs).collect()}
    for (i, _), g in zip(texts, groups):
        assert aligned[i] == (sum((a for a, _ in g), []), sum((b for _, b in g), []),
                              [len(a) for a, _ in g], [len(b) for _, b in g])


def test_few_blocks_are_read_at_once(spark, texts, monkeypatch, tmp_path):
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    docs = make_docs(spark, texts).coalesce(1)
    want = Counter(map(tuple, alignment.link_support(docs).select(columns).collect()))
    monkeypatch.setattr(alignment, "BLOCK_TOKENS", 100)
    monkeypatch.setattr(alignment, "fresh_dir", lambda *_: str(tmp_path / "blocks"))
    assert Counter(map(tuple, alignment.link_support(docs).select(columns).collect())) == want
    stored = [pq.ParquetFile(f).metadata for f in (tmp_path / "blocks").glob("*.parquet")]
    sizes = [m.row_group(i).num_rows for m in stored for i in range(m.num_row_groups)]
    assert sum(sizes) > 8 == max(sizes)
    monkeypatch.undo()
    assert {tuple(r) for r in alignment.link_support(docs.where("text is null")).select(columns[1:]).collect()} == {(0,) * 6}


def test_wide_groups_give_the_same_links(monkeypatch):
    r = np.random.default_rng(1)
    a_sizes, b_sizes = r.integers(1, 12, 50), r.integers(1, 12, 50)
    a, b = r.integers(0, 5, a_sizes.sum()), r.integers(0, 5, b_sizes.sum())

    def links():
        found = Counter()
        for pair, times, group in zip(*map(np.ndarray.tolist, alignment.group_links(a, b, a_sizes, b_sizes))):
            found[pair, group] += times
        return found

    want = links()
    monkeypatch.setattr(alignment, "WIDE_GROUP", 1 << 40)
    assert links() == want and want.total() == (a_sizes * b_sizes).sum()


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    r = random.Random(7)
    words = {"".join(r.choices("abcé", k=r.randint(5, 7))): r.choice([3, 4, 6, 9, 12, 24, 50]) for _ in range(700)}
    words |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 30, "alone": 9}
    best = {}
    for w, n in words.items():
        others = sorted((-m, v) for v, m in words.items() if near(w, v))
        form = others[0] if others and -others[0][0] >= 2 * n else None
        best[w] = form and form[1], len(others)
    want = set()
    for w, n in words.items():
        root = w
        while best[root][0]:
            root = best[root][0]
        want.add((w, best[w][0], root, n, best[w][1], words.get(best[w][0])))
    rows = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, other string")
    assert {tuple(x) for x in spelling.group_variants(rows).collect()} == want
    assert spelling.group_variants(rows.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = [(1, "Straße STRASSE straße Éclair éclair"), (2, None), (3, ""), (4, "x" * 4 + " ÉCLAIR Éclair1Éclair " + "straße " * 2)]
    got = {tuple(r) for r in spelling.count_words(make_docs(spark, texts)).collect()}
    assert got == {("straße", 4), ("Éclair", 4)}
