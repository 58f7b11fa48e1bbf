"""The stages that filter a corpus, one after another, on small made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

from fairday.llm import decontaminate, language, line_dedup, mixing, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, gone string, _gone string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(5, 9))) for _ in range(n))


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch_dir):
    def stored(name, frame):  # each stage reads what the one before it wrote
        frame.write.parquet(f"{scratch_dir}/{name}")
        return spark.read.parquet(f"{scratch_dir}/{name}")

    item = prose(900, 40)
    texts = {i: prose(i, 80) for i in range(60)}
    texts |= {60: texts[3].replace(" ", "  "), 61: prose(61, 40) + " " + item + " " + prose(62, 40), 62: "vile " * 5 + prose(63, 60),
              63: prose(64, 80) + "\nthe same footer line", 64: prose(65, 80) + "\nThe same footer line "}
    # Made-up insults for the test: texts with "vile" are labelled toxic.
    texts |= {i: "vile " * (1 + i % 6) + prose(i, 40 + i % 50) for i in range(100, 200)}
    rows = [(i, t, "en", "ab"[i % 2], len(t), "x", "y") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1, int("vile" in t)) for i, t in texts.items() if i != 62],
                                   "doc_id long, quality int, toxic int")
    ids = lambda frame: {r["doc_id"] for r in frame.select("doc_id").collect()}
    good = stored("good", quality.keep_good(docs, labels))
    assert ids(good) == {i for i, t in texts.items() if "vile" not in t} and good.columns == docs.columns
    lined = stored("lined", line_dedup.drop_repeated_lines(good))
    assert {r["doc_id"]: r["text"] for r in lined.where("n_dropped > 0").collect()} == {64: prose(65, 80)}
    single = stored("single", simhash.drop_near_duplicates(lined.select(*docs.columns)))
    assert ids(lined) - ids(single) == {60}
    clean = stored("clean", decontaminate.without_leaks(single, spark.createDataFrame([(1, item)], "item_id long, text string")))
    assert ids(single) - ids(clean) == {61}
    mixed = mixing.take_mix(clean, slot_words=32).drop("n_chars")
    assert ids(mixed) <= ids(clean) and {r["source"] for r in mixed.collect()} == {"a", "b"}


def test_delivered_texts_follow_the_targets(spark):
    texts = {i: prose(i, 30 + 7 * (i % 50)).replace(" ", "\n  " if i % 3 else " ") for i in range(300)} | {300: None, 301: " ", 302: "one"}
    rows = [(i, t, "en", "ab"[i % 2] if i % 5 else None, 0, "x", "y") for i, t in texts.items()]
    rows += [(None, "no id", "en", "a", 0, "x", "y"), rows[7], (8, "again with another text", "en", "a", 0, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("gone", "slot")
    got = mixing.take_mix(docs, slot_words=64)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "_gone", "slot", "at", "n_words"]
    pieces = got.collect()
    shares = mixing.mix(docs, slot_words=64).documents.where("doc_id is not null").collect()
    words, taken, slots = defaultdict(int), defaultdict(int), defaultdict(list)
    for p in pieces:
        assert len(p["text"].split()) == p["n_words"] and any(p["text"] in r[1] for r in rows if r[0] == p["doc_id"] and r[1])
        words[p["source"]] += p["n_words"]
        taken[p["doc_id"]] += p["n_words"]
        slots[p["slot"]].append((p["at"], p["n_words"], p["doc_id"]))
    targets = {r["target"] for r in shares}
    assert all(min(abs(n - t) for t in targets) <= 64 + 2 * 233 for n in words.values()) and len(words) == 3
    assert all(taken[r["doc_id"]] == r["taken"] for r in shares if r["doc_id"] not in (7, 8))
    for parts in slots.values():
        held = sorted(p for p in parts if p[2] != 7)  # both rows of 7 give the same piece
        assert all(a + n <= b for (a, n, _), (b, _, _) in zip(held, held[1:])) and held[-1:] <= [(64, 0, 0)]
    assert mixing.take_mix(docs.limit(0)).count() == 0


def test_marks_of_variety_do_not_depend_on_length():
    kinds = {n: {f[:9] for f in quality.text_features(prose(n, n)) if f.startswith("\0")} for n in (1, 29, 30, 999, 1000)}
    assert len({frozenset(k) for k in kinds.values()}) == 1


def test_numbers_are_not_letters(spark):
    docs = [(i, f"{w} {w}er {w}ing", lang, "s", 1, "", "") for i in range(40) for w, lang in [("thing", "en"), ("ding", "de")]]
    odd = [(900, "½ ² ①", "en", "s", 1, "", ""), (901, None, "en", "s", 1, "", ""), (902, "", "de", "s", 1, "", "")]
    rows = language.identify_held_out(spark.createDataFrame(docs + odd, SCHEMA)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in rows if r["doc_id"] >= 900} == {900: "und", 901: "und", 902: "und"}
